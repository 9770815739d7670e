"""Plain single-machine versions of what the corpus operators compute."""

from __future__ import annotations

import re
from collections import defaultdict

BLANKS = " \t\n\x0b\x0c\r"
WORD = re.compile("[^\x20\x09-\x0D]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_sets(texts: dict[int, str | None], width: int) -> dict[int, frozenset]:
    out = {}
    for key, text in texts.items():
        words = WORD.findall((text or "").translate(FOLD))
        out[key] = frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()
    return out


def similar_groups(texts: dict[int, str | None], width: int, percent: int) -> dict[int, tuple[int, int]]:
    """Number of shingles and smallest reachable key, by comparing all pairs that share a shingle."""
    sets = shingle_sets(texts, width)
    root = {key: key for key in texts}

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    holders = defaultdict(list)
    for key in sorted(texts):
        common = defaultdict(int)
        for shingle in sets[key]:
            for other in holders[shingle]:
                common[other] += 1
            holders[shingle].append(key)
        for other, n in common.items():
            if 100 * n >= percent * (len(sets[key]) + len(sets[other]) - n):
                a, b = find(key), find(other)
                root[max(a, b)] = min(a, b)
    return {key: (len(sets[key]), find(key)) for key in texts}


def kept_lines(texts: dict[int, str | None], length: int = 40, documents: int = 5) -> dict[int, tuple[int, int, str]]:
    """Lines before, lines dropped, and the text that stays."""
    key_of = lambda line: line.strip(BLANKS).translate(FOLD)
    holders = defaultdict(set)
    for key, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key_of(line)].add(key)
    out = {}
    for key, text in texts.items():
        lines = (text or "").split("\n")
        stay = [line for line in lines if len(key_of(line)) < length or len(holders[key_of(line)]) < documents
                or max(holders[key_of(line)]) == key]
        out[key] = len(lines), len(lines) - len(stay), "\n".join(stay)
    return out


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = defaultdict(int)
    for window in windows:
        count[window] += 1
    repeated = {i + k for i, window in enumerate(windows) if count[window] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))


def _luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else (2 * digit - 9 if digit > 4 else 2 * digit)
    return total % 10 == 0


def personal_data(text: str | None) -> list[str]:
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and _luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15))
    return [f"{kind}:{m.start()}:{m.end()}" for kind, rule, good in rules for m in re.finditer(rule, text or "") if good(m[0])]


def secrets(text: str | None) -> list[str]:
    rules = (
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         lambda m: len(m[2]) >= 8),
        ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 32))
    found = [(m.start(), k, m.end()) for k, (_, rule, good) in enumerate(rules) for m in re.finditer(rule, text or "") if good(m)]
    return [f"{rules[k][0]}:{start}:{end}" for start, k, end in sorted(found)]
