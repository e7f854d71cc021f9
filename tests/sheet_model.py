"""A plain-Python model of sheet names, types and edits, for checking the jobs."""

import re

NA = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
      "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INT = re.compile(r"^[+-]?[0-9]{1,18}$")


def view_names(headers, n):
    orig = [(headers[i] if i < len(headers) and headers[i] not in (None, "") else f"Unnamed: {i}")
            for i in range(n)]
    given = []
    for i, x in enumerate(orig):
        if x not in given:
            given.append(x)
            continue
        k = sum(1 for y in orig[:i] if y == x)
        while f"{x}.{k}" in orig or f"{x}.{k}" in given:
            k += 1
        given.append(f"{x}.{k}")
    return given


def kept(rows):
    """rows: {row_idx: cells}; rows up to the last with a non-blank cell."""
    last = max((r for r, cells in rows.items() if any(c["kind"] != "blank" for c in cells)), default=-1)
    return {r: c for r, c in rows.items() if r <= last}


def missing(cell):
    return (cell is None or cell["kind"] in ("blank", "error") or cell["value"] is None
            or (cell["kind"] == "text" and cell["value"] in NA))


def column_type(cells):
    present = [c for c in cells if not missing(c)]
    if not present:
        return "DOUBLE"
    nums = [c for c in present if c["kind"] in ("number", "text") and DEC.match(c["value"])]
    if len(nums) == len(present):
        return "BIGINT" if all(INT.match(c["value"]) for c in nums) else "DOUBLE"
    if all(c["kind"] == "boolean" for c in present):
        return "BOOLEAN"
    if all(c["kind"] == "datetime" for c in present):
        return "TIMESTAMP_NTZ"
    return "STRING"


def apply_edits(rows, names, edits):
    """rows: {row_idx: cells} kept; edits: distinct records (file_id, seq unique)."""
    ops = [(e["seq"], e["op"].lower(), e["row_idx"], e["changes"]) for e in edits]
    exists = set(rows) | {r for _, op, r, _ in ops if op == "insert"}
    deleted = {r for _, op, r, _ in ops if op == "delete"}
    best = {}
    for seq, op, r, changes in ops:
        if op not in ("insert", "update") or r not in exists:
            continue
        for idx, ch in enumerate(changes):
            if ch["column"] in names:
                key = (r, names.index(ch["column"]))
                if key not in best or (seq, idx) > best[key][0]:
                    best[key] = ((seq, idx), {"kind": ch["kind"], "value": ch["value"]})
    out = {}
    for r in sorted(exists - deleted):
        cells = rows.get(r, [])
        out[r] = [best[(r, i)][1] if (r, i) in best else
                  (cells[i] if i < len(cells) else {"kind": "blank", "value": None})
                  for i in range(len(names))]
    return out
