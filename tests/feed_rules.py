"""A line-at-a-time Python statement of the feed validation rules, for tests only."""

import csv
import datetime
import re

HEADER = "ticker,close,low,high,volume,date,name"
_DECIMAL = re.compile(r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?")
_WHOLE = re.compile(r"[+-]?\d+")
_YMD = re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2})")


def split(line):
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return text, [""]
    return text, next(csv.reader([text]))


def parse_date(s):
    m = _YMD.fullmatch(s)
    if not m:
        return None
    try:
        return datetime.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def parse_decimal(s):
    return float(s) if _DECIMAL.fullmatch(s) else None


def parse_whole(s):
    if not _WHOLE.fullmatch(s):
        return None
    v = int(s)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def classify(line):
    """(status, reason, bar) where bar is (ticker, close, low, high, volume, date, name)."""
    text, fields = split(line)
    if text == HEADER:
        return "header", None, None
    if len(fields) != 7:
        return "rejected", "field_count", None
    f = [x.strip(" \t") for x in fields]
    date = parse_date(f[5])
    if date is None:
        return "rejected", "bad_date", None
    nums = [parse_decimal(f[1]), parse_decimal(f[2]), parse_decimal(f[3]), parse_whole(f[4])]
    if any(v is None for v in nums):
        return "rejected", "bad_number", None
    return "accepted", None, (f[0], nums[0], nums[1], nums[2], nums[3], date, f[6])
