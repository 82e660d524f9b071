"""A sequential dictionary model of the keyed change rules, used as a test oracle."""

OPS = ("insert", "update", "insert_or_update", "replace", "delete")


def static_reason(ch, writable, limits, key_limit=40):
    if ch["_op"] not in OPS:
        return "op"
    if ch["id"] is None or len(ch["id"]) > key_limit:
        return "id"
    s = ch["_set"]
    if s is None or any(c is None or c not in writable for c in s):
        return "set"
    for c, lim in limits.items():
        if c in s and ch[c] is not None and len(ch[c]) > lim:
            return "long"
    return None


def apply_sequential(base_rows, changes, columns, limits, key="id"):
    """Apply ``changes`` (dicts) in list order to ``base_rows``; return (table, rejected seqs)."""
    writable = [c for c in columns if c != key]
    table = {r[key]: dict(r) for r in base_rows if r[key] is not None}
    null_rows = [dict(r) for r in base_rows if r[key] is None]
    rejected = []
    for ch in changes:
        if static_reason(ch, writable, limits):
            rejected.append(ch["_seq"])
            continue
        k, op, s = ch["id"], ch["_op"], ch["_set"]
        exists = k in table
        if op == "insert" and exists or op == "update" and not exists:
            rejected.append(ch["_seq"])
            continue
        if op == "delete":
            table.pop(k, None)
        elif op == "update" or (op == "insert_or_update" and exists):
            for c in s:
                table[k][c] = ch[c]
        else:
            row = {c: None for c in columns}
            row[key] = k
            for c in s:
                row[c] = ch[c]
            table[k] = row
    return list(table.values()) + null_rows, rejected
