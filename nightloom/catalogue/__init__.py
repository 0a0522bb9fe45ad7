"""Feed definitions for the voucher shop's warehouse. These are declarative; the load logic is implemented elsewhere."""

from nightloom.catalogue.documents import DOCUMENT_FEEDS
from nightloom.catalogue.exports import EXPORT_FEEDS
from nightloom.catalogue.orders import ORDER_FEEDS
from nightloom.catalogue.reports import REPORT_FEEDS

FEEDS = {
    feed.name: feed
    for feed in (*ORDER_FEEDS, *DOCUMENT_FEEDS, *EXPORT_FEEDS, *REPORT_FEEDS)
}
