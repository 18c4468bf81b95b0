"""Per-record parser for catalogue lines written as Python dict literals.

Catalogue records look like ``{'asin': '0001', 'title': u'Caf\\xe9', 'price': 3,
'related': {'also_bought': [...]}, 'salesRank': {'Toys': 5}, ...}``.  They use
Python 2 literal syntax (single quotes, ``\\xNN`` escapes, ``u''`` prefixes,
``None``) and occasionally JSON's ``null``/``true``/``false``.  JSON readers
cannot decode them faithfully, so each line goes through ``ast`` here.

This module is a small per-row helper: Spark feeds it Arrow batches through
``mapInArrow`` and does all joins, grouping and storage itself.  It imports
nothing from the rest of the package so executors can run it by value.
"""

import ast
import json
import warnings

import pyarrow as pa

REQUIRED_KEYS = ("asin", "title", "price", "related", "salesRank", "brand", "categories")

# Status values, in the order they are tested.
ACCEPTED = "ok"
UNPARSABLE = "unparsable"
MISSING_KEY = "missing_key"
BAD_BRAND = "bad_brand"

# JSON spellings of the three singleton constants that some lines carry.
_JSON_CONSTANTS = {"null": None, "true": True, "false": False}


class _JsonConstants(ast.NodeTransformer):
    def visit_Name(self, node):
        if node.id in _JSON_CONSTANTS:
            return ast.copy_location(ast.Constant(_JSON_CONSTANTS[node.id]), node)
        return node


def _no_constant(name):
    raise ValueError(f"{name} is not a literal")


def _is_plain(text):
    """Whether ``text`` means the same in JSON, if it is JSON at all once its quotes are double.

    Python allows fewer nested brackets than JSON.
    """
    return not ('"' in text or "\\" in text or "\n" in text or "\r" in text) and text.count("[") + text.count("{") < 100


def literal_value(text):
    """Evaluate ``text`` as a Python literal; JSON null/true/false are accepted.

    Raises ``ValueError``/``SyntaxError`` (and friends) when it is not a literal.
    Never executes code.  Most records need no Python parser, which takes many times as long.
    """
    if _is_plain(text):
        try:
            return json.loads(text.replace("'", '"'), parse_constant=_no_constant)
        except ValueError:
            pass
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        try:
            return ast.literal_eval(text)
        except ValueError:
            tree = ast.parse(text.lstrip(" \t"), mode="eval")
            return ast.literal_eval(_JsonConstants().visit(tree).body)


def _text(value):
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bytes):
        return value.decode("latin-1")
    return str(value)


def _price(value):
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        return None
    try:
        return float(value)
    except OverflowError:
        return None


def _rank(value):
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, int):
        return value if -(2**63) <= value < 2**63 else None
    if isinstance(value, float) and value == value and abs(value) < 2**63:
        return int(value)
    return None


def _text_list(value):
    if not isinstance(value, (list, tuple)):
        return None
    return [_text(item) for item in value]


def _related(value):
    if not isinstance(value, dict):
        return None
    return {_text(key): _text_list(items) for key, items in value.items() if key is not None}


def _sales_rank(value):
    if not isinstance(value, dict):
        return None
    return {_text(key): _rank(rank) for key, rank in value.items() if key is not None}


def _categories(value):
    if not isinstance(value, (list, tuple)):
        return None
    return [_text_list(path) for path in value]


def parse_record(text):
    """Return ``(status, fields)`` for one catalogue line.

    ``fields`` is a dict of the seven kept keys converted to the declared
    column types, or ``None`` when the line is not accepted.
    """
    try:
        record = literal_value(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError, OverflowError):
        return UNPARSABLE, None
    if not isinstance(record, dict):
        return UNPARSABLE, None
    if any(key not in record for key in REQUIRED_KEYS):
        return MISSING_KEY, None
    brand = record["brand"]
    if not isinstance(brand, str) or not brand.strip():
        return BAD_BRAND, None
    return ACCEPTED, {
        "asin": _text(record["asin"]),
        "title": _text(record["title"]),
        "price": _price(record["price"]),
        "related": _related(record["related"]),
        "salesRank": _sales_rank(record["salesRank"]),
        "brand": brand,
        "categories": _categories(record["categories"]),
    }


_TEXTS = pa.list_(pa.string())
OUTPUT_TYPES = {
    "status": pa.string(), "asin": pa.string(), "title": pa.string(), "price": pa.float64(), "related": pa.map_(pa.string(), _TEXTS),
    "salesRank": pa.map_(pa.string(), pa.int64()), "brand": pa.string(), "categories": pa.list_(_TEXTS), "rejected_value": pa.string(),
}
#: Decoded records take many times the memory of their lines, so only so many are held at once.
LINES_AT_ONCE = 1000


def _parse_line(text):
    status, fields = parse_record(text) if text is not None else (UNPARSABLE, None)
    if not fields:
        return {"status": status, "rejected_value": text}
    for key in ("related", "salesRank"):
        if fields[key] is not None:
            fields[key] = list(fields[key].items())
    return {"status": status, **fields}


def parse_batches(batches, key_columns=("line_id",), text_column="value"):
    """``mapInArrow`` body: parse each line of each Arrow batch.

    Emits the key columns, ``status``, the seven typed fields (null unless
    accepted) and the original text for lines that were not accepted.
    """
    for whole in batches:
        for start in range(0, whole.num_rows, LINES_AT_ONCE):
            batch = whole.slice(start, LINES_AT_ONCE)
            rows = [_parse_line(text) for text in batch.column(text_column).to_pylist()]
            parsed = [pa.array([row.get(name) for row in rows], kind) for name, kind in OUTPUT_TYPES.items()]
            yield pa.RecordBatch.from_arrays([batch.column(name) for name in key_columns] + parsed, [*key_columns, *OUTPUT_TYPES])
