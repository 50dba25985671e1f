"""Publish-time reading by the documented rules, in plain Python, for brute-force tests."""

from __future__ import annotations

import datetime as dt
import re

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
ZONES = {"GMT": 0, "UT": 0, "Z": 0, "EST": -5, "EDT": -4, "CST": -6, "CDT": -5, "MST": -7, "MDT": -6,
         "PST": -8, "PDT": -7}
RFC = re.compile(r"(?:[A-Za-z]{3},[ \t]*)?(\d{1,2})[ \t]+([A-Za-z]{3})[ \t]+(\d{4})[ \t]+(\d{2}):(\d{2}):(\d{2})[ \t]+(\S+)")
ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})")


def read_time(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    m = RFC.fullmatch(t)
    try:
        if m:
            d, mon, y, hh, mm, ss, zone = m.groups()
            if mon not in MONTHS:
                return None
            if zone in ZONES:
                off = dt.timedelta(hours=ZONES[zone])
            elif re.fullmatch(r"[+-]\d{4}", zone):
                sign = 1 if zone[0] == "+" else -1
                off = sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[3:5]))
            else:
                return None
            local = dt.datetime(int(y), MONTHS.index(mon) + 1, int(d), int(hh), int(mm), int(ss))
            return (local - off).replace(tzinfo=None)
        m = ISO.fullmatch(t)
        if m:
            y, mo, d, hh, mm, ss, frac, zone = m.groups()
            micros = int((frac or "0")[:6].ljust(6, "0"))
            local = dt.datetime(int(y), int(mo), int(d), int(hh), int(mm), int(ss), micros)
            off = dt.timedelta(0)
            if zone != "Z":
                sign = 1 if zone[0] == "+" else -1
                off = sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
            return local - off
    except ValueError:
        return None
    return None


def wall_clock(text):
    """The wall-clock time written in readable publish-time text, ignoring its zone."""
    instant = read_time(text)
    if instant is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    m = RFC.fullmatch(t)
    if m:
        d, mon, y, hh, mm, ss, _ = m.groups()
        return dt.datetime(int(y), MONTHS.index(mon) + 1, int(d), int(hh), int(mm), int(ss))
    y, mo, d, hh, mm, ss, frac, _ = ISO.fullmatch(t).groups()
    return dt.datetime(int(y), int(mo), int(d), int(hh), int(mm), int(ss), int((frac or "0")[:6].ljust(6, "0")))
