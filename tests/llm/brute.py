"""Plain versions of the corpus operators, for small inputs."""

from __future__ import annotations

import re
from itertools import combinations


def shingles(text: str | None) -> set[tuple[str, ...]]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def components(texts: dict[int, str | None]) -> dict[int, int]:
    """The lowest linked id of each document."""
    sets, label = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {i: low if x == high else x for i, x in label.items()}
    return label


def repeated_bytes(texts: list[bytes], length: int = 200) -> list[list[bool]]:
    """Which bytes of each text lie in a string of the given length that starts twice or more."""
    seen: dict[bytes, int] = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            seen[t[i:i + length]] = seen.get(t[i:i + length], 0) + 1
    out = []
    for t in texts:
        covered, reach = [], 0
        for i in range(len(t)):
            if i + length <= len(t) and seen[t[i:i + length]] > 1:
                reach = i + length
            covered.append(i < reach)
        out.append(covered)
    return out
