"""Small reference versions of the text operators, written for clarity only."""

import hashlib
import re

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def words(text):
    return WORD.findall(fold(text))


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def contamination(text, items, window=13):
    w = words(text)
    hit, found = set(), set()
    for item, content in items:
        x = words(content)
        n = min(window, len(x))
        for i in range(len(x) - n + 1 if n else 0):
            for j in range(len(w) - n + 1):
                if w[j : j + n] == x[i : i + n]:
                    hit.update(range(j, j + n))
                    found.add(str(item))
    return len(w), len(hit), len(found), digest(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(w)


def identifiers(text):
    text = text or ""
    found = [(m.start(), 0, "email", m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m[0].split(".")):
            found.append((m.start(), 1, "ip", m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()]
        total = sum(x if i % 2 == 0 else (2 * x - 9 if x > 4 else 2 * x) for i, x in enumerate(reversed(d)))
        if 14 <= len(d) <= 19 and total % 10 == 0:
            found.append((m.start(), 2, "card", m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, "phone", m.end()))
    return [f"{k}:{a}:{b}" for a, _, k, b in sorted(found)]


def kept_after_repeats(rows, units_of, join, width):
    """(id, units, kept units) of each row when every window that starts earlier is removed."""
    first = {}
    texts = [(i, units_of(t)) for i, t in rows]
    for i, u in texts:
        for s in range(len(u) - width + 1):
            w = join(u[s : s + width])
            first[w] = min(first.get(w, (i, s)), (i, s))
    for i, u in texts:
        gone = set()
        for s in range(len(u) - width + 1):
            if first[join(u[s : s + width])] < (i, s):
                gone.update(range(s, s + width))
        yield i, len(u), gone, [x for k, x in enumerate(u) if k not in gone]
