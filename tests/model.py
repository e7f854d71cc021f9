"""A row-at-a-time model of the named-table load, for checking the Spark plan.

It follows the rules one row after another, the way a single process would
load a document: clear, create tables, then for each incoming row count the
stored rows that equal it on the supplied columns and insert it when there
are none. Only for small inputs built by the tests.
"""

WS = "".join(chr(c) for c in range(0x10000) if chr(c).isspace())


def lower_ascii(s):
    return "".join(chr(ord(ch) + 32) if "A" <= ch <= "Z" else ch for ch in s)


def unique(headers):
    seen, out = {}, []
    for h in headers:
        seen[h] = seen.get(h, 0) + 1
        out.append(h if seen[h] == 1 else f"{h}_{seen[h]}")
    return out


def load(grids, catalog, stored, clear_first=True):
    """grids: {(file_id, table_idx): [cells of row 0, row 1, ...]} (dedupe done).

    catalog: list of (table_name, table_ord, headers); stored: list of
    (table_name, id, cells). Returns (catalog after, inserted rows).
    """
    cat = {lower_ascii(n): [n, o, list(h)] for n, o, h in catalog}
    counters = {}
    for n, i, _ in stored:
        counters[n] = max(counters.get(n, 0), i)
    rows = [] if clear_first else [r for r in stored if r[0] in {c[0] for c in catalog}]
    rows = [(n, i, list(c)) for n, i, c in rows]
    tables = []
    for key in sorted(grids):
        g = grids[key]
        title = (g[0][0] if g[0] else "").strip(WS)
        heads = unique([c.strip(WS) for c in g[1]]) if len(g) > 1 else None
        tables.append((key, len(g), title, heads, [[c.strip(WS) for c in r] for r in g[2:]]))
    first_valid = {}
    for key, n, title, heads, data in tables:
        low = [lower_ascii(h) for h in heads] if heads is not None else None
        bad = n == 1 or (low is not None and (len(set(low)) < len(low) or "id" in low))
        if n >= 3 and not bad and lower_ascii(title) not in first_valid:
            first_valid[lower_ascii(title)] = (title, heads)
    next_ord = max([o for _, o, _ in catalog], default=0)
    inserted = []
    for key, n, title, heads, data in tables:
        low = [lower_ascii(h) for h in heads] if heads is not None else None
        if n < 3 or len(set(low)) < len(low) or "id" in low:
            continue
        k = lower_ascii(title)
        if k not in cat:
            t, h = first_valid[k]
            next_ord += 1
            cat[k] = [t, next_ord, list(h)]
        name, _, schema = cat[k]
        schema_low = [lower_ascii(s) for s in schema]
        if any(lower_ascii(h) not in schema_low for h in heads):
            continue
        for cells in data:
            if len(cells) != len(heads):
                continue
            aligned = [cells[low.index(s)] if s in low else None for s in schema_low]
            supplied = [i for i, v in enumerate(aligned) if v is not None]
            dup = any(r[0] == name and all(i < len(r[2]) and r[2][i] is not None and r[2][i] == aligned[i]
                                           for i in supplied) for r in rows)
            if not dup:
                counters[name] = counters.get(name, 0) + 1
                rows.append((name, counters[name], aligned))
                inserted.append((name, counters[name], aligned))
    new_catalog = sorted((v[0], v[1], v[2]) for v in cat.values())
    return new_catalog, inserted
