"""A plain forward search for the cheapest repair of one conversation, to compare with."""

import hashlib

PATTERN = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(rows: list[tuple]) -> tuple:
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, digest) of rows (turn, role, text)."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, faults = set(), []
    for _, role, text in rows:
        body = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    # The best (cost, edits, turns) for each last role so far.
    best = {"": (0, "", ())}

    def offer(table, last, candidate):
        if last not in table or candidate[:2] < table[last][:2]:
            table[last] = candidate

    def with_inserts(table):
        for _ in range(3):
            for last, (cost, edits, turns) in list(table.items()):
                role = PATTERN[last][-1]
                offer(table, role, (cost + 2, edits + "I", (*turns, ("user:" if role == "u" else "assistant:"))))
        return table

    for (_, role, text), fault in zip(rows, faults):
        after = {}
        for last, (cost, edits, turns) in with_inserts(best).items():
            offer(after, last, (cost + 3, edits + "D", turns))
            if fault in ("", "truncated"):
                extra = fault == "truncated"
                if role[:1] and role[:1] in PATTERN[last]:
                    offer(after, role[0], (cost + extra, edits + "K", (*turns, f"{role}:{text}")))
                new = PATTERN[last][-1]
                offer(after, new, (cost + 2 + extra, edits + "R", (*turns, ("user:" if new == "u" else "assistant:") + text)))
        best = after
    with_inserts(best)
    cost, edits, turns = min(best[last] for last in ("", "a") if last in best)
    numbers = {r[0] for r in rows} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits,
            hashlib.sha256("\n".join(turns).encode()).hexdigest())
