"""Start the selected queries concurrently before their tests, since each barely uses one core on these small inputs."""

from concurrent.futures import wait

import pytest

from tests.support.compare import started


@pytest.fixture(scope="package", autouse=True)
def run_ahead(request, spark, data_folders):
    selected_queries = [
        item.callspec.params.get("query")
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    futures = [
        started(query, spark, folder)
        for query in selected_queries
        if query
        for folder in data_folders
    ]
    yield
    wait([future for future in futures if not future.cancel()])
