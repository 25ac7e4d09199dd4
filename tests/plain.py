"""Pure-Python, per-message reference implementation used to verify the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import Decimal

from tillflow.schemas import PURCHASE

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not standard JSON")


class _JsonFloat(float):
    """A JSON number with a decimal point or exponent that retains its source text."""

    def __init__(self, text: str) -> None:
        self.text = text


def parse_json_object(payload: bytes | None) -> dict | None:
    """Parse the payload as a single JSON object, or return None if it is not one."""
    try:
        parsed = json.loads(
            (payload or b"").decode(),
            parse_float=_JsonFloat,
            parse_constant=_reject_json_constant,
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def _parse_number(text: str, *allowed_literals: str) -> float:
    if text not in allowed_literals and not re.fullmatch(
        r"-?\d+(\.\d+)?([eE][+-]?\d+)?", text, re.ASCII
    ):
        raise ValueError(text)
    return float(text)


def _parse_timestamp(text: str) -> dt.datetime:
    if re.fullmatch(r"-?\d+", text, re.ASCII):
        return _EPOCH + dt.timedelta(milliseconds=int(text))
    if re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,3})?(Z|[+-][01]\d:[0-5]\d)?", text
    ):
        timestamp = dt.datetime.fromisoformat(text)
    elif re.fullmatch(r"\w{3} \d\d?, \d{4} \d\d?:\d\d:\d\d [AP]M", text):
        timestamp = dt.datetime.strptime(text, "%b %d, %Y %I:%M:%S %p")
    else:
        raise ValueError(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.UTC)


def _cast_value(value: object, data_type: str) -> object:
    value = value.text if isinstance(value, _JsonFloat) else value
    is_text = value is None or isinstance(value, str)
    text = value if is_text else json.dumps(value, separators=(",", ":"))
    if data_type == "string":
        # An unpaired surrogate cannot be encoded as UTF-8 and is replaced with "?".
        return text and text.encode(errors="replace").decode()
    if data_type == "timestamp":
        return _parse_timestamp(text) if text else None
    if data_type == "double":
        return _parse_number(text or "0", "NaN", "Infinity", "-Infinity")
    int_value = int(_parse_number(text or "0"))
    if not -(2**31) <= int_value < 2**31:
        raise OverflowError(text)
    return int_value


def decode(payload: bytes | None) -> dict | None:
    """Decode the payload into purchase columns, or return None if it is malformed."""
    parsed = parse_json_object(payload)
    if parsed is None:
        return None
    try:
        return {
            column: _cast_value(parsed.get(name), data_type)
            for column, name, data_type in PURCHASE.fields
        }
    except (ValueError, OverflowError):
        return None


def mask_card(card_number: str) -> str:
    match = re.match(r"(?:[^-]*-){3}([^-]*)", card_number.rstrip("-"))
    return f"xxxx-xxxx-xxxx-{match[1]}" if match else "xxxx"


def topic_records(message: dict) -> dict[str, tuple[str | int | None, dict]]:
    """Return the (key, record) pair for each topic the message is routed to."""
    purchase = decode(message["msg_value"])
    if not purchase or purchase["card_number"] is None:
        return {}
    purchase["card_number"] = mask_card(purchase["card_number"])
    full_record = {name: purchase[column] for column, name, _ in PURCHASE.fields}
    date = purchase["purchase_date"]
    amount = purchase["price"] * purchase["quantity"]
    points = 0 if math.isnan(amount) else int(max(-(2**31), min(amount, 2**31 - 1)))
    pattern = {
        "zipCode": purchase["zip_code"],
        "item": purchase["item_purchased"],
        "date": date,
    }
    reward = {
        "customerId": f"{format_console_value(purchase['last_name'])},{format_console_value(purchase['first_name'])}",
        "purchaseTotal": amount,
        "totalRewardPoints": points,
        "currentRewardPoints": points,
    }

    key = (
        None
        if message.get("msg_key") is None
        else message["msg_key"].decode(errors="replace")
    )
    records = {
        "patterns": (key, {**pattern, "amount": amount}),
        "rewards": (key, reward),
    }
    if purchase["price"] > 5 and date:
        records["purchases"] = epoch_millis(date), full_record
    if (department := format_console_value(purchase["department"]).lower()) in (
        "coffee",
        "electronics",
    ):
        records[department] = key, full_record
    return records


def epoch_millis(timestamp: dt.datetime) -> int:
    return (timestamp - _EPOCH) // dt.timedelta(milliseconds=1)


def format_console_value(value: object) -> str:
    """Format a value to match the console output."""
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.UTC).strftime("%a %b %d %H:%M:%S UTC %Y")
    if isinstance(value, float) and (
        0 < abs(value) < 1e-3 or 1e7 <= abs(value) < math.inf
    ):
        mantissa, exponent = f"{Decimal(repr(value)).normalize():E}".split("E")
        return f"{mantissa}{'' if '.' in mantissa else '.0'}E{int(exponent)}"
    return value if isinstance(value, str) else json.dumps(value)
