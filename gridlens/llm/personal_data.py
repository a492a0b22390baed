"""Personal data in texts: strict patterns, and a skip-chain conditional random field around them.

E-mail and IP addresses, payment cards and phone numbers in their usual form are found by pattern.
Other mentions, such as access tokens or a phone number without its country code, are judged by a random
field over all candidate mentions of a document. Neighbouring mentions share a potential, and so do
mentions anywhere in the text whose digits or names are alike; loopy message passing then carries
what is known about one mention to the others. Its weights are fitted to the strict findings of a
bounded sample of texts and to a few labelled examples.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LABELS = (*KINDS, "secret", "other")
SECRET, OTHER = len(KINDS), len(KINDS) + 1
SAMPLE_TEXTS = 2_000
ROUNDS = 8
MIN_BELIEF = 0.9
MAX_NEAR = 1.0
SUFFIX_DIGITS = 7
SAMPLE_CHARS = 20_000
EXAMPLE_SHARE = 0.2

# Mentions in the brackets of made-up sentences, with their labels.
EXAMPLES = (
    ('token = "<8f14e45fceea167a5a36dedd4bea2543>"', "secret"),
    ('api_key: "<AbC9dEf3GhI7jKl2MnO5pQr8>"', "secret"),
    ("Authorization: Bearer <9zX8yW7vU6tS5rQ4pO3nM2lK1j>", "secret"),
    ("password=<correct7horse8battery9staple>", "secret"),
    ("my access token <c4ca4238a0b923820dcc509a6f75849b> works", "secret"),
    ('"client_secret": "<q1w2e3r4t5y6u7i8o9p0a1s2>"', "secret"),
    ("it was sent with <eccbc87e4b5ce2fe28308fd9f2a7baf3>", "secret"),
    ("and there stood <d3d9446802a44259755d38e6d163e820>", "other"),
    ("fixed in commit <a87ff679a2f3e71d9181a67b7542122c>", "other"),
    ("sha256: <e4da3b7fbbce2345d7772b0674a318d5e4da3b7f>", "other"),
    ("checksum = <1679091c5a880faf6fb5e6087eb1b2dc>", "other"),
    ("see the file <annual_report_2019_final_version_2>", "other"),
    ("at revision <45c48cce2e2d7fbdea1afc51c7c6ad26>", "other"),
    ("Phone: <(555) 010-4477>", "phone"),
    ("call me at <555 010 9921> tonight", "phone"),
    ("tel <0555-010-2233>", "phone"),
    ("mail <anna@intranet>", "email"),
    ("serial number <555 010 3344>", "other"),
    ("an order of <120000450>", "other"),
    ("from <2016-10-06 10:00>", "other"),
)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MENTION = re.compile(r"\+?\(?[0-9](?:[ ().-]{0,2}[0-9])++|[^\s@]{1,64}@[^\s@]{1,255}")
_OPAQUE = re.compile(r"[A-Za-z0-9_/+=-]{20,}+")
_ROUGH = r"[0-9@]"
_CUES = (("mail", "contact"), ("phone", "tel", "call", "fax", "mobile"), ("card", "visa", "payment"),
         ("token", "secret", "passw", "pwd", "api_key", "api-key", "apikey", "auth", "bearer", "credential", "access key"),
         ("commit", "sha", "md5", "checksum", "digest", "revision", "hash"))
N_FEATURES = 16

Span = tuple[int, int, str]


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def strict_spans(text: str) -> list[Span]:
    """Start, end and kind of every strict match, leftmost and without overlap within a kind.

    Each pattern is searched in time proportional to the text, whatever the text holds.
    """
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            done = match.end()
            found.append((start, done, "email"))
        at = text.find("@", max(at + 1, done))
    for run in _DOTTED.finditer(text):
        parts, start = run[0].split("."), run.start()
        for k in range(0, len(parts) - 3, 4):
            end = start + len(".".join(parts[k: k + 4]))
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts[k: k + 4]):
                found.append((start, end, "ip"))
            start = end + 1
    for pattern, kind, least, most in ((_CARD, "card", 12, 19), (_PHONE, "phone", 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind != "card" or _luhn(digits)):
                found.append((m.start(), m.end(), kind))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _is_opaque(mention: str) -> bool:
    """Long, without blanks, and of letters mixed with at least four digits."""
    return (_OPAQUE.fullmatch(mention) is not None and sum(c.isdigit() for c in mention) >= 4
            and any(c.isalpha() for c in mention))


def _features(text: str, start: int, end: int) -> np.ndarray:
    """What a mention looks like, apart from what makes it a strict match."""
    mention = text[start:end]
    opaque, digits = _is_opaque(mention), sum(c.isdigit() for c in mention)
    before = text[max(0, start - 24): start].lower()
    return np.array([1, opaque, "@" in mention, *(not opaque and a <= digits <= b for a, b in ((0, 4), (5, 8), (9, 12), (13, 1e9))),
                     mention.count(".") == 3, not opaque and any(c in mention for c in "( )-"), "ip" in before.split(),
                     before.rstrip("\"' ")[-1:] in ("=", ":"), *(any(w in before for w in cue) for cue in _CUES)], float)


def _alike(text: str, start: int, end: int) -> str:
    """What repeated or similar mentions have in common: the last digits, the name before the @, or all of a token."""
    mention = text[start:end]
    if "@" in mention:
        return mention.split("@")[0].lower()
    if _is_opaque(mention):
        return mention
    digits = "".join(c for c in mention if c.isdigit())
    return digits[-SUFFIX_DIGITS:] if len(digits) >= SUFFIX_DIGITS else ""


def _apart(found: Iterable[re.Match], taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Those matches that overlap nothing in ``taken``, which is in order of the text."""
    out, k, reached = [], 0, 0
    for m in found:
        while k < len(taken) and taken[k][0] < m.end():
            reached = max(reached, taken[k][1])
            k += 1
        if reached <= m.start():
            out.append((m.start(), m.end(), -1))
    return out


def _mentions(text: str, strict: list[Span]) -> list[tuple[int, int, int]]:
    """Strict matches with their label, and other candidates with -1, in order of the text.

    A token may hold digits that also make a strict match; both are kept.
    """
    taken = sorted((a, b, KINDS.index(k)) for a, b, k in strict)
    opaque = _apart((m for m in _OPAQUE.finditer(text) if _is_opaque(m[0]) and text[m.end(): m.end() + 1] != "@"),
                    [t for t in taken if t[2] == KINDS.index("email")])
    taken = sorted(taken + opaque)
    return sorted(taken + _apart(_MENTION.finditer(text), taken))


def fit_weights(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unary weights and the log-potentials of neighbouring and of similar mentions.

    Each part is fitted by itself (piecewise training): a regularised softmax for single mentions, and
    smoothed co-occurrence for pairs. ``EXAMPLES`` make up a fixed share of what the softmax learns from,
    so it knows every label whatever the texts hold. Tokens in the texts have no known label and teach nothing.
    """
    n = len(LABELS)
    x, y = [], []
    near, alike = np.ones((n, n)), np.ones((n, n)) + 100 * np.eye(n)
    for text in texts:
        nodes = _mentions(text, strict_spans(text))
        # What resembles a strict match elsewhere in the text is no example of anything else.
        known = {_alike(text, a, b) for a, b, label in nodes if label >= 0}
        nodes = [m for m in nodes if m[2] >= 0 or not (
            _is_opaque(text[m[0]: m[1]]) or (key := _alike(text, *m[:2])) and key in known)]
        labels = [label if label >= 0 else OTHER for _, _, label in nodes]
        x += [_features(text, a, b) for a, b, _ in nodes]
        y += labels
        for a, b in zip(labels, labels[1:]):
            near[a, b] += 1
    share = np.full(len(x), (1 - EXAMPLE_SHARE) / max(len(x), 1))
    for text, label in EXAMPLES:
        start, end = text.index("<"), text.index(">") - 1
        x.append(_features(text.replace("<", "").replace(">", ""), start, end))
        y.append(LABELS.index(label))
    share = np.append(share, np.full(len(EXAMPLES), EXAMPLE_SHARE / len(EXAMPLES)))
    rows, place = np.unique(np.column_stack([x, y]), axis=0, return_inverse=True)
    share = np.bincount(place.ravel(), share)[:, None]
    x, target, weights = rows[:, :-1], np.eye(n)[rows[:, -1].astype(int)], np.zeros((N_FEATURES, n))
    for _ in range(3000):
        p = np.exp(x @ weights)
        p /= p.sum(1, keepdims=True)
        weights += 0.5 * (x.T @ (share * (target - p)) - 0.0005 * weights)
    ratio = near / near.sum(1, keepdims=True) / (near.sum(0) / near.sum())
    return weights, np.clip(np.log(ratio), -MAX_NEAR, MAX_NEAR), np.log(alike / alike.mean())


def infer(unary: np.ndarray, edges: list[tuple[int, int, np.ndarray]], rounds: int = ROUNDS) -> np.ndarray:
    """Beliefs of all nodes after loopy sum-product message passing with damping."""
    if not edges:
        p = np.exp(unary - unary.max(1, keepdims=True))
        return p / p.sum(1, keepdims=True)
    a = np.array([e[0] for e in edges] + [e[1] for e in edges])
    b = np.array([e[1] for e in edges] + [e[0] for e in edges])
    potential = np.exp(np.array([e[2] for e in edges] + [e[2].T for e in edges]))
    back = np.roll(np.arange(len(a)), -len(edges))
    messages = np.zeros((len(a), unary.shape[1]))
    for _ in range(rounds + 1):
        total = unary.copy()
        np.add.at(total, b, messages)
        out = total[a] - messages[back]
        out = np.log(np.einsum("eij,ei->ej", potential, np.exp(out - out.max(1, keepdims=True))) + 1e-300)
        messages = 0.5 * messages + 0.5 * (out - out.max(1, keepdims=True))
    p = np.exp(total - total.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def added_spans(text: str, strict: list[Span], model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> list[Span]:
    """Further mentions that the field is sure of."""
    nodes = _mentions(text, strict)
    if all(label >= 0 for _, _, label in nodes):
        return []
    groups = defaultdict(list)
    for i, (a, b, _) in enumerate(nodes):
        if key := _alike(text, a, b):
            groups[key].append(i)
    # Similar mentions form a ring rather than all pairs, so the work stays in proportion to them.
    groups = [g for g in groups.values() if len(g) > 1]
    weights, near, alike = model
    unary = np.array([_features(text, a, b) for a, b, _ in nodes]) @ weights
    label = np.array([n[2] for n in nodes])
    # Two neighbours shift the odds by a bounded factor; where that cannot suffice, no message needs to be sent.
    odds = unary[:, :OTHER].max(1) - unary[:, OTHER] + 4 * MAX_NEAR
    if not any(label[i] < 0 for g in groups for i in g) and odds[label < 0].max() < np.log(MIN_BELIEF / (1 - MIN_BELIEF)):
        return []
    unary[label >= 0] = np.where(np.arange(len(LABELS)) == label[label >= 0, None], 0.0, -30.0)
    edges = [(i, i + 1, near) for i in range(len(nodes) - 1)]
    edges += [(i, j, alike) for g in groups for i, j in zip(g, g[1:] + (g[:1] if len(g) > 2 else []))]
    beliefs = infer(unary, edges)
    best = beliefs.argmax(1)
    sure = (label < 0) & (best != OTHER) & (beliefs.max(1) >= MIN_BELIEF)
    return [(*nodes[i][:2], LABELS[best[i]]) for i in np.flatnonzero(sure)]


def find_personal_data(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """``doc_id``, strict findings per kind, ``strict`` and ``spans`` as kind:start:end lists, and ``n_spans``.

    Positions count characters. Null or empty texts have no spans; repeated rows are each searched; other
    columns are not read. The field is fitted to the first ``SAMPLE_CHARS`` characters of about ``sample_texts``
    texts with digits or an @, chosen by a hash of id and text; all texts are searched whole.
    """
    rough = docs.where(F.col("text").rlike(_ROUGH))
    share = sample_texts / max(rough.count(), 1)
    chosen = rough.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30))))
    sample = chosen.select(F.substring("text", 1, SAMPLE_CHARS).alias("text")).limit(2 * sample_texts).collect()
    model = fit_weights(sorted(r.text for r in sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            likely = pc.fill_null(pc.match_substring_regex(texts, _ROUGH), False).to_numpy(zero_copy_only=False)
            counts, strict_text, all_text = np.zeros((5, len(batch)), np.int64), [""] * len(batch), [""] * len(batch)
            for i in np.flatnonzero(likely):
                text = texts[int(i)].as_py()
                strict = strict_spans(text)
                every = sorted(strict + added_spans(text, strict, model), key=lambda s: (s[0], LABELS.index(s[2])))
                counts[-1, i] = len(every)
                for _, _, kind in strict:
                    counts[KINDS.index(kind), i] += 1
                strict_text[i], all_text[i] = (",".join(f"{k}:{a}:{b}" for a, b, k in s) for s in (strict, every))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, counts), pa.array(strict_text), pa.array(all_text)],
                ["doc_id", *[f"n_{k}" for k in KINDS], "n_spans", "strict", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, n_spans bigint, strict string, spans string")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, with a digest of the strict findings."""
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("strict", 256).alias("base_sha256"), "spans", "n_spans")
