"""Plain single-machine versions of some operators, to compare their results with."""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from hashlib import sha256

WHITE = " \t\n\x0b\x0c\r"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(values) -> str:
    return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in values))


def _levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][at:at + 16]) for at in range(0, len(out[-1]), 16)])
    return out


def _way(levels: list[list[str]], node: int, claimed: str) -> tuple[list[str], str]:
    """The siblings up to the top, and the top that a claimed digest leads to."""
    siblings = []
    for nodes in levels[:-1]:
        first = node // 16 * 16
        left, right = nodes[first:node], nodes[node + 1:first + 16]
        siblings += left + right
        claimed, node = digest(*left, claimed, *right), node // 16
    return siblings, claimed


def merkle_proofs(rows) -> list[tuple]:
    """What the manifest says about rows of (doc_id, source, leaf, claimed)."""
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append(row)
    names = sorted(sources, key=lambda name: (name is not None, (name or "").encode()))
    for own in sources.values():
        own.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[2]))
    trees = [_levels([row[2] for row in sources[name]]) for name in names]
    top, out = _levels([levels[-1][0] for levels in trees]), []
    for place, (name, levels) in enumerate(zip(names, trees)):
        for node, (doc_id, _, leaf, claimed) in enumerate(sources[name]):
            below, folded = _way(levels, node, claimed)
            above, folded = _way(top, place, folded)
            root = top[-1][0]
            out.append((doc_id, leaf, levels[-1][0], root, digest(*below, *above), folded, folded == root))
    return sorted(out, key=str)


def cheapest_edits(turns: str, faults: str) -> tuple[int, str]:
    """Search by cost over all edits whose roles may still become a good conversation."""
    waiting, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, roles = heapq.heappop(waiting)
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        made = [role for role in "ua" if re.fullmatch("s?(ua)*u?", roles + role)]
        waiting += [(cost + 3, audit + "I", at, roles + role) for role in made]
        if at < len(turns):
            waiting.append((cost + 4, audit + "D", at + 1, roles))
            extra = 3 * (faults[at] == "t")
            if faults[at] not in "bd":
                waiting += [(cost + 3 + extra, audit + "R", at + 1, roles + role) for role in made]
                if re.fullmatch("s?(ua)*u?", roles + turns[at]):
                    waiting.append((cost + extra, audit + "K", at + 1, roles + turns[at]))
        heapq.heapify(waiting)


def mended_conversations(rows) -> list[tuple]:
    """The summary of every conversation in rows of (conv_id, turn, role, text)."""
    talks, out = defaultdict(list), []
    for talk, turn, role, text in rows:
        talks[talk].append((turn, " " if role is None else role, " " if text is None else text))
    for talk, own in talks.items():
        own.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode(), row[2].encode()))
        numbers = [turn for turn, *_ in own if turn is not None]
        gaps = max(numbers) - min(numbers) + 1 - len({*numbers}) if numbers else 0
        faults, said = "", set()
        for _, role, text in own:
            end = text.strip(WHITE)[-1:]
            faults += "b" if not end else "d" if (role, text) in said else " " if end in ".!?" else "t"
            said.add((role, text))
        initials = "".join(role[:1] or " " for _, role, _ in own)
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        cost, audit = cheapest_edits(initials, faults)
        left, kept = iter(own), []
        for edit in audit:
            made = "assistant" if kept and kept[-1][0][0] == "u" else "user"
            _, role, text = (None, made, "") if edit == "I" else next(left)
            if edit != "D":
                kept.append((made if edit == "R" else role, text))
        out.append((talk, gaps, *map(faults.count, "bdt"), illegal, cost, audit,
                    digest("\n".join(f"{role}:{text}" for role, text in kept))))
    return sorted(out, key=str)
