"""Plain-Python statement of the catalogue rules, row by row.

It re-derives the load (cleaning, JSON kinds, points, dates, rejects,
upsert) and the strict result check with the standard library only, so the
Spark jobs can be compared against an independent implementation on small
tables.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone

WS = "".join(c for c in map(chr, range(0x110000)) if c.isspace())
CELLS = (
    "collection_object_id", "guid", "guid_prefix", "scientific_name", "species", "dec_lat", "dec_long",
    "began_date", "spec_locality", "relatedcatalogeditems", "attributedetail", "partdetail",
    "collectors", "othercatalognumbers", "remarks",
)


def normalize(cell):
    if cell is None or cell == "":
        return None
    return cell.strip(WS)


class _Invalid(ValueError):
    pass


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Invalid("duplicate key")
    return dict(pairs)


def _no_constant(name):
    raise _Invalid(name)


def strict_json(text):
    """(True, value) when text is exactly one valid JSON value, else (False, None)."""
    try:
        return True, json.loads(text, object_pairs_hook=_no_dupes, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return False, None


def kind(cell):
    if cell is None:
        return None
    wrapped = (cell.startswith("{") and cell.endswith("}")) or (cell.startswith("[") and cell.endswith("]"))
    if wrapped and strict_json(cell)[0]:
        return "object" if cell.startswith("{") else "array"
    return "string"


def json_value(cell):
    k = kind(cell)
    return strict_json(cell)[1] if k in ("object", "array") else None


_DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def number(text):
    if text is None or not _DEC.fullmatch(text):
        return None
    v = float(text)
    return v if math.isfinite(v) else None


def point(lat_text, lon_text):
    """(present, lat, lon, status)."""
    present = bool(lat_text) and bool(lon_text)
    if not present:
        return False, None, None, None
    lat, lon = number(lat_text), number(lon_text)
    if lat is None or lon is None:
        return True, None, None, "not_numeric"
    if not (-90 <= lat <= 90 and -180 <= lon <= 180):
        return True, lat, lon, "out_of_range"
    return True, lat, lon, "ok"


_ISO = re.compile(
    r"([0-9]{4})(?:-([0-9]{2})(?:-([0-9]{2}))?)?"
    r"(?:T([0-9]{2})(?::([0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?"
)


def instant(text):
    if text is None:
        return None
    m = _ISO.fullmatch(text)
    if m:
        y, mo, d, h, mi, s, frac, zone = m.groups()
        try:
            micro = int((frac[1:] + "000000")[:6]) if frac else 0
            value = datetime(int(y), int(mo or 1), int(d or 1), int(h or 0), int(mi or 0), int(s or 0), micro, tzinfo=timezone.utc)
        except ValueError:
            return None
        if zone and zone != "Z":
            sign = 1 if zone[0] == "+" else -1
            hh, mm = int(zone[1:3]), int(zone[4:6])
            if hh > 23 or mm > 59:
                return None
            value = value - sign * timedelta(hours=hh, minutes=mm)
        return value
    if re.fullmatch(r"[+-]?[0-9]+", text):
        ms = int(text)
        try:
            return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=ms)
        except OverflowError:
            return None
    return None


def _objects(v):
    return isinstance(v, list) and all(isinstance(e, dict) for e in v)


def _as_list(v):
    if isinstance(v, dict):
        return [v]
    return v if isinstance(v, list) else []


def reject_reason(row):
    """First failing check of a raw export line, or None."""
    n = {c: normalize(row.get(c)) for c in CELLS}
    trailing = row.get("trailing_cells")
    if trailing:
        return "extra_cells"
    if not row.get("collection_object_id"):
        return "missing_id"
    present, _, _, status = point(n["dec_lat"], n["dec_long"])
    if present and status != "ok":
        return "bad_coordinates"
    if n["began_date"] is not None and instant(n["began_date"]) is None:
        return "bad_date"
    ad, pd = json_value(n["attributedetail"]), json_value(n["partdetail"])
    for cell, value in ((n["attributedetail"], ad), (n["partdetail"], pd)):
        if cell is not None and not (isinstance(value, dict) or _objects(value)):
            return "bad_nested"
    for part in _as_list(pd):
        pa = part.get("part_attributes")
        if pa is not None and not (isinstance(pa, dict) or _objects(pa)):
            return "bad_nested"
    for c in ("guid", "guid_prefix", "scientific_name", "relatedcatalogeditems"):
        if kind(n[c]) == "object":
            return "bad_scalar"
    elements = list(_as_list(ad))
    for part in _as_list(pd):
        elements += _as_list(part.get("part_attributes"))
    for e in elements:
        if isinstance(e.get("attribute_type"), dict) or isinstance(e.get("attribute_value"), dict):
            return "bad_scalar"
    return None


def catalogue(lines, files):
    """{specimen_id: (winning row, normalized cells)} from raw line dicts and manifest dicts."""
    exported = {f["export_file"]: f["exported_at"] for f in files}
    best = {}
    for row in lines:
        if reject_reason(row) is not None:
            continue
        key = (exported.get(row["export_file"]), row["export_file"], row["line_no"])
        sid = row["collection_object_id"]
        if sid not in best or key > best[sid][0]:
            best[sid] = (key, row)
    return {sid: row for sid, (_, row) in best.items()}


def _is_str(v):
    return isinstance(v, str)


def _attr_failure(e, prefix):
    if not isinstance(e, dict):
        return prefix
    for f in ("attribute_type", "attribute_value"):
        if not _is_str(e.get(f)):
            return f"{prefix}.{f}"
    for f in ("attribute_remark", "attribute_date"):
        if e.get(f) is not None and not _is_str(e.get(f)):
            return f"{prefix}.{f}"
    return None


def decode_failure(row):
    """Path of the first field breaking the result shape, or None."""
    n = {c: normalize(row.get(c)) for c in CELLS}
    for f in ("guid", "species"):
        if n[f] is None or kind(n[f]) != "string":
            return f
    for f in ("relatedcatalogeditems", "dec_lat", "dec_long", "spec_locality"):
        if n[f] is not None and kind(n[f]) != "string":
            return f
    if n["partdetail"] is not None:
        if kind(n["partdetail"]) != "array":
            return "partdetail"
        for i, p in enumerate(json_value(n["partdetail"])):
            pre = f"partdetail[{i}]"
            if not isinstance(p, dict):
                return pre
            for f in ("partID", "part_name"):
                if not _is_str(p.get(f)):
                    return f"{pre}.{f}"
            for f in ("condition", "disposition", "part_remark", "part_barcode"):
                if p.get(f) is not None and not _is_str(p.get(f)):
                    return f"{pre}.{f}"
            pa = p.get("part_attributes")
            if pa is not None:
                if not isinstance(pa, list):
                    return f"{pre}.part_attributes"
                for j, e in enumerate(pa):
                    bad = _attr_failure(e, f"{pre}.part_attributes[{j}]")
                    if bad:
                        return bad
    if n["attributedetail"] is not None:
        if kind(n["attributedetail"]) != "array":
            return "attributedetail"
        for i, e in enumerate(json_value(n["attributedetail"])):
            bad = _attr_failure(e, f"attributedetail[{i}]")
            if bad:
                return bad
    return None


def wildcard_regex(text):
    """Regex for the wrapped wildcard text *text* (backslash escapes)."""
    wrapped = "*" + text + "*"
    out, i = [], 0
    while i < len(wrapped):
        ch = wrapped[i]
        if ch == "\\" and i + 1 < len(wrapped):
            out.append(re.escape(wrapped[i + 1]))
            i += 2
            continue
        out.append(".*" if ch == "*" else "." if ch == "?" else re.escape(ch))
        i += 1
    return re.compile("".join(out), re.DOTALL)


def wildcard_match(value, text):
    return value is not None and wildcard_regex(text).fullmatch(value) is not None


def attributes(row):
    """Specimen attribute elements of a catalogue row as dicts (bare object wrapped)."""
    value = json_value(normalize(row.get("attributedetail")))
    return [e for e in _as_list(value) if isinstance(e, dict)]


def text_of(v):
    """Text of a typed field value: strings as is, other JSON values as JSON."""
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))
