"""Repair of one conversation by trying all cheapest edits, without any of the library's code."""

import hashlib
import re
from functools import cache

WHITE = " \t\n\x0b\x0c\r"


def report(rows):
    """``rows``: (turn, role, text), in order. Returns the columns of the report after conv_id."""
    seen, faults = set(), []
    for _, role, text in rows:
        body = text.rstrip(WHITE)
        fault = "b" if not body else "d" if (role, text) in seen else "t" if body[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
    known = [t for t, _, _ in rows if t is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))

    @cache
    def best(i, made, inserted):
        """(cost, audit, turns) of the least repair of the rows from i on, after the roles in ``made``'s last two."""
        found = []
        if i == len(rows) and made in ("", "a"):
            found.append((0, "", ()))
        if inserted < 3:
            for role in ("user", "assistant"):
                if follows(made, role[0]):
                    c, a, t = best(i, role[0], inserted + 1)
                    found.append((c + 3, "I" + a, ((role, ""), *t)))
        if i < len(rows):
            c, a, t = best(i + 1, made, 0)
            found.append((c + 4, "D" + a, t))
            if faults[i] in ("", "t"):
                own = 3 if faults[i] else 0
                for letter, role, cost in (("K", rows[i][1], 0), ("R", "user", 3), ("R", "assistant", 3)):
                    if follows(made, role[:1]):
                        c, a, t = best(i + 1, role[0], 0)
                        found.append((c + cost + own, letter + a, ((role, rows[i][2]), *t)))
        return min(found, default=(10**9, "", ()))

    def follows(made, initial):
        return initial in {"": "su", "s": "u", "u": "a", "a": "u"}[made] and initial != ""

    cost, audit, turns = best(0, "", 0)
    assert re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in turns))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()
    return [faults.count("b"), faults.count("d"), faults.count("t"), gaps, illegal, cost, audit, digest], turns
