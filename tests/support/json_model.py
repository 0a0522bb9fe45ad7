"""Pure-Python reference model for JSON document validation, independent of the library's schemas."""

import json
import re
from datetime import UTC, date, datetime

S = "string"
L = "long"
D = "double"
B = "boolean"
T = "timestamp"

# A trailing ! marks a required field.
SCHEMAS = {
    "merchant": {
        **{
            "merchantId": L,
            "name": S,
            "isActive": B,
            "isPublished": B,
            "createdAt": L,
            "lastUpdateAt": L,
        },
        "description": S,
        "redemptionAddress": {
            "cityTown": S,
            "pincode": S,
            "latitude": D,
            "longitude": D,
        },
        "catInfo": [{"key": S, "isPrimary": B, "fields": [{"key": S, "values": [S]}]}],
    },
    "customer": {
        **{
            "customerId": S,
            "name": S,
            "gender": S,
            "isDeleted": B,
            "createdAt": L,
            "lastModifiedAt": L,
        },
        "dob": {"day": L, "month": L, "year": L},
        "deviceIds": [S],
        "addresses": [{"city": S, "pincode": S, "isPrimary": B}],
    },
    "category": {
        "_id": S,
        "name": S,
        "displayName": S,
        "path": S,
        "vertical": S,
        "sortOrder": L,
        "isActive": B,
    },
    "offer": {
        **{"_id": L, "title": S, "createdTime": L, "updateTime": L},
        "updateHistory": [{"createdAt": L, "lastUpdatedAt": L}],
    },
    "message": {
        **{
            "_id": L,
            "communicationId": L,
            "userId": S,
            "communicationMedium": L,
            "lifeCycleStatus": L,
        },
        **{
            "statusMessage": S,
            "createdAt": L,
            "updatedAt": L,
            "smsWrapper": {"content": S, "messageId": L},
        },
    },
    "message_status": {
        "messageId": L,
        "lifeCycleStatus": L,
        "statusMessage": S,
        "createdAt": L,
    },
    "funnel_state": {
        **{
            "cid": L,
            "createdAt": L,
            "updatedAt": L,
            "isInside": B,
            "currentTxNumber": L,
        },
        "txActedUpon": [{"orderId": L, "predictedAOV": D, "predictedCat": S}],
    },
    "merchant_edit": {
        **{
            "merchantId": L,
            "raisedOn": L,
            "raisedBy": S,
            "raisedFrom": S,
            "isRequestResolved": B,
            "resolvedOn": L,
        },
        "changeRequest": [{"attribute": S, "resolution": S}],
    },
    "city_visit": {
        "cid!": L,
        "cityId": L,
        "cityName": S,
        "enteredAt": L,
        "lastChecked": L,
        "isUserLocationOn": B,
    },
    "payment": {"paymentMode": S, "createdAt": L, "gatewayResponse": {}},
    "attribution": {"createdAt": L, "payload!": "payload"},
}
GATEWAY_SCHEMAS = {
    "1": {"txnid": S, "amount": S, "status": S, "error": S, "addedon": T},
    "2": {
        "ORDERID": L,
        "TXNAMOUNT": D,
        "STATUS": S,
        "RESPCODE": "long or blank",
        "TXNDATETIME": T,
        "TXNDATE": "date",
    },
    "3": {
        "orderid": L,
        "amount": D,
        "statuscode": L,
        "statusdescription": S,
        "txndate": T,
    },
}
PAYLOAD_SCHEMA = {
    **{
        "event_name": S,
        "event_time!": T,
        "download_time": T,
        "install_time": T,
        "click_time": T,
    },
    **{"media_source": S, "ad": S, "ad_id": S, "adset_id": S},
}
EVENT_SCHEMA = {
    "event": S,
    "properties": {
        **{
            "time": L,
            "distinct_id": S,
            "src_city": S,
            "city": S,
            "model": S,
            "wifi": B,
            "page_type": S,
        },
        **{
            "duration": D,
            "sub_cat": S,
            "campaign_id": S,
            "search_string": S,
            "Is_user_Logged_in": S,
        },
    },
}
CONVERSION_SCHEMA = {
    "Stat": {
        "id": S,
        "affiliate_id": S,
        "status": S,
        "payout": D,
        "sale_amount": D,
        "datetime": T,
    },
    "Offer": {"name": S},
    "Affiliate": {"company": S},
}
AFFILIATE_SCHEMA = {
    "Affiliate": {
        "id": L,
        "company": S,
        "status": S,
        "fraud_profile_score": L,
        "referral_id": L,
        "date_added": T,
    }
}


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def _reject_json_constant(constant: str):
    raise ValueError(constant)


def parse(text: str) -> dict | None:
    """Parse a JSON object, returning None for malformed JSON or a non-object value."""
    try:
        value = json.loads(
            text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=_reject_json_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def unwrap(value):
    if isinstance(value, dict) and len(value) == 1:
        ((name, inner),) = value.items()
        pattern = {"$oid": ".*", "$numberLong": r"-?[0-9]+(\.[0-9]+)?"}.get(name)
        if pattern and type(inner) is str and re.fullmatch(pattern, inner, re.DOTALL):
            return inner
    return value


def fit(value, schema):
    """Cast a value to the schema, lowercasing field names. Raise ValueError on a schema mismatch."""
    value = unwrap(value)
    if value is None or (value == "" and schema == "long or blank"):
        return None
    if isinstance(schema, dict) and isinstance(value, dict):
        return {
            name.rstrip("!").lower(): cast_field(value, name, field_type)
            for name, field_type in schema.items()
        }
    if isinstance(schema, list) and isinstance(value, list):
        return [fit(item, schema[0]) for item in value]
    if isinstance(value, bool) and schema in (B, S):
        return value if schema == B else json.dumps(value)
    if isinstance(value, str) and isinstance(schema, str):
        return _cast_text(str(value), schema)
    raise ValueError(value)


def cast_field(document: dict, name: str, field_type):
    value = fit(document.get(name.rstrip("!")), field_type)
    if value is None and name.endswith("!"):
        raise ValueError(name)
    return value


def _cast_text(text: str, dtype: str):
    if dtype == S:
        return text
    if (
        dtype.startswith(L)
        and re.fullmatch(r"-?[0-9]+(\.0)?", text)
        and -(2**63) <= int(text.split(".")[0]) < 2**63
    ):
        return int(text.split(".")[0])
    if dtype == D and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?", text):
        return float(text)
    if dtype == "date" and re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII):
        return date.fromisoformat(text)
    if dtype == T and re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII):
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)
    if dtype == "payload" and parse(text) is not None:
        return fit(parse(text), PAYLOAD_SCHEMA)
    raise ValueError(text)


def assess(document: dict | None, schema: dict) -> dict:
    """Return the cast top-level fields (None where invalid), plus ``reason`` and ``bad_fields``."""
    fields = {name.rstrip("!").lower(): None for name in schema}
    bad_fields = []
    if not isinstance(document, dict):
        return {**fields, "reason": "not_json", "bad_fields": None}
    for name, field_type in schema.items():
        try:
            fields[name.rstrip("!").lower()] = cast_field(document, name, field_type)
        except ValueError:
            bad_fields.append(name.rstrip("!"))
    return {
        **fields,
        "reason": "misfit" if bad_fields else None,
        "bad_fields": ",".join(sorted(bad_fields)) or None,
    }


def validate_line(feed: str, text: str) -> dict:
    document = parse(text)
    schema = SCHEMAS.get(feed, {})
    if (
        feed == "payment"
        and document
        and isinstance(mode := unwrap(document.get("paymentMode")), str)
    ):
        schema = {**schema, "gatewayResponse": GATEWAY_SCHEMAS.get(mode, {})}
    return assess(document, schema)


def clean_name(name: str) -> str:
    return (
        "src_city"
        if name == "city"
        else name.replace("$", "").replace(" ", "_").replace("-", "_")
    )


def deduplicate_property_names(properties: dict) -> dict[str, str]:
    """Map each normalized property name to one raw name, preferring an exact match, then the first seen."""
    raw_names = {}
    for name, value in properties.items():
        if (
            name == "Duration"
            and type(value) is str
            and re.fullmatch(r"[0-9]+\.[0-9]+", value)
        ):
            continue
        if clean_name(name) == name or clean_name(name) not in raw_names:
            raw_names[clean_name(name)] = name
    return raw_names


def parse_properties(text: str) -> dict:
    properties = (parse(text) or {}).get("properties")
    return properties if isinstance(properties, dict) else {}


def validate_event(text: str) -> dict:
    document = parse(text)
    properties = parse_properties(text)
    if properties:
        document["properties"] = {
            clean: properties[raw]
            for clean, raw in deduplicate_property_names(properties).items()
        }
    return assess(document, EVENT_SCHEMA)
