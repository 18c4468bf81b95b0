"""Plain-Python model of the warehouse, used as a brute-force cross-check.

It reads the raw tables with pyarrow and recomputes the documented results
row by row, independently of Spark.
"""

import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction

import pyarrow.parquet as pq

from reviewlake.functions.literals import parse_record

EPOCH = datetime(1970, 1, 1)
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def load(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _number(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


def rating_reason(value):
    parts = value.split(",")
    if value == "":
        return "blank"
    if len(parts) < 4:
        return "short"
    if _number(parts[2]) is None:
        return "bad_rating"
    if _number(parts[3]) is None:
        return "bad_timestamp"
    return None


def parse_ratings(lines):
    out = []
    for row in lines:
        if rating_reason(row["value"]) is None:
            parts = row["value"].split(",")
            day = EPOCH + timedelta(days=math.floor(float(parts[3]) / 86400))
            out.append(dict(line_id=row["line_id"], user=parts[0], asin=parts[1],
                            rating=math.trunc(float(parts[2])), review_date=day))
    return out


def parse_catalogue(lines):
    out = []
    for row in lines:
        status, fields = parse_record(row["value"])
        if status == "ok":
            out.append(dict(line_id=row["line_id"], **fields))
    return out


def round_half_up(total, count):
    q = Fraction(abs(total), count) * 100
    units = math.floor(q + Fraction(1, 2))
    return math.copysign(units, total) / 100.0 if total else 0.0


def stats(rows, key):
    groups = defaultdict(list)
    for r in rows:
        groups[r[key]].append(r)
    out = {}
    for k, rs in groups.items():
        ratings = [r["rating"] for r in rs]
        dates = [r["review_date"] for r in rs]
        out[k] = dict(review_count=len(rs), avg_rating=round_half_up(sum(ratings), len(rs)),
                      min_rating=min(ratings), max_rating=max(ratings),
                      first_review_date=min(dates), last_review_date=max(dates))
    return out


class Model:
    def __init__(self, data_dir):
        self.ratings = parse_ratings(load(data_dir, "rating_lines"))
        self.meta = parse_catalogue(load(data_dir, "catalog_lines"))
        records = Counter(m["asin"] for m in self.meta)
        self.fact = []
        for r in self.ratings:
            for _ in range(records.get(r["asin"], 0)):
                d = r["review_date"]
                self.fact.append(dict(user=r["user"], asin=r["asin"], rating=r["rating"], review_date=d,
                                      review_year=d.year, review_month=d.month, review_day=d.day))
        self.pstats = stats(self.fact, "asin")
        self.ustats = stats(self.fact, "user")
        self.products = sorted({(m["asin"], m["brand"], m["title"], m["price"]) for m in self.meta
                                if m["asin"] in self.pstats}, key=repr)
        known = {p[0] for p in self.products}
        raw_edges = [(m["asin"], a, t) for m in self.meta for t, lst in (m["related"] or {}).items()
                     for a in (lst or [])]
        self.edges = sorted({e for e in raw_edges if e[0] in known or e[1] in known}, key=repr)
        rows_per_asin = Counter(p[0] for p in self.products)
        self.cat_ranks = [(m["asin"], r, c) for m in self.meta for c, r in (m["salesRank"] or {}).items()
                          for _ in range(rows_per_asin.get(m["asin"], 0))]
        best = {}
        for a, r, _ in self.cat_ranks:
            if r is not None:
                best[a] = min(best.get(a, r), r)
        self.best_rank = best
        self.cats = [(m["asin"], c) for m in self.meta for path in (m["categories"] or []) for c in (path or [])
                     for _ in range(rows_per_asin.get(m["asin"], 0))]
