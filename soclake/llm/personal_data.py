"""Finding personal data in texts: known patterns, and further mentions of the same data in other forms.

A phone number with its country code is easy to know; the same number without it, later in the text, is not. A
conditional random field labels all mentions of a text together. Neighbouring mentions share potentials, and so do
distant ones that name the same digits or the same address (skip edges), so that what a pattern knows in one place
tells about the others. Messages are passed along these edges until they settle.

The field learns from the corpus itself: values that the patterns find, written in another form, with a link to
the known mention and without one, and all number-like strings that no pattern knows.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soclake.llm.staging import staged

#: In the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone")
OTHER, EMAIL, IP, CARD, PHONE = range(5)
LABELS = 5

#: The part of an address from its @ on; what stands before it is found from there, so that long words cost nothing.
_AT_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Mentions that no pattern knows: seven to nineteen digits in any grouping, four short
#: groups, and addresses with "at" or "dot" written out.
_NUMBER = re.compile(r"(?<![0-9+])[0-9](?:(?:[ ()./-]{0,2}[0-9]){6,18}|[0-9]{0,2}(?:[ -][0-9]{1,3}){3})(?![0-9])")
_WRITTEN = re.compile(r"\s?(?:\(at\)|\[at\]|\bat\b)\s?([A-Za-z0-9-]++(?:(?:\.|\s?(?:\(dot\)|\[dot\]|\bdot\b)\s?)[A-Za-z0-9-]++)+)|@([A-Za-z0-9-]++(?:\s?(?:\(dot\)|\[dot\]|\bdot\b)\s?[A-Za-z0-9-]++)+)")
_DOT = re.compile(r"\s?(?:\(dot\)|\[dot\]|\bdot\b)\s?")
_DIGITS = re.compile("[0-9]+")
#: Forms of such mentions: four small parts, up to 9, 13 and 19 digits, an address.
PARTS, SHORT, MIDDLE, LONG, ADDRESS = FORMS = range(5)

Mention = tuple[int, int, int, int, str]  # start, label, end, form, what it names


def _is_card(digits: str) -> bool:
    if not 14 <= len(digits) <= 19:
        return False
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) < 256


def _start_of_name(text: str, end: int, floor: int) -> int:
    while end > floor and text[end - 1] in _LOCAL:
        end -= 1
    return end


def known_mentions(text: str) -> list[tuple[int, int, int]]:
    """(start, label, end) of all that the patterns find, in order; matches of one pattern don't overlap."""
    found, floor = [], 0
    for m in _AT_HOST.finditer(text):
        start = _start_of_name(text, m.start(), floor)
        if start < m.start():
            floor = m.end()
            found.append((start, EMAIL, floor))
    if _DIGITS.search(text):
        found += [(m.start(), IP, m.end()) for m in _IP.finditer(text) if all(map(_small, m[0].split(".")))]
        found += [(m.start(), CARD, m.end()) for m in _CARD.finditer(text) if m.end() - m.start() > 13 and _is_card(m[0].replace(" ", "").replace("-", ""))]
        found += [(m.start(), PHONE, m.end()) for m in _PHONE.finditer(text) if 10 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15]
    return sorted(found)


def _named(value: str) -> tuple[int, str]:
    """(form, what it names) of a number: four small parts, or its last eight digits."""
    parts = _DIGITS.findall(value)
    if len(parts) == 4 and all(map(_small, parts)):
        return PARTS, ".".join(p.lstrip("0") or "0" for p in parts)
    digits = "".join(parts)
    return SHORT if len(digits) < 10 else MIDDLE if len(digits) < 14 else LONG, digits[-8:]


def unknown_mentions(text: str, known: list[tuple[int, int, int]]) -> list[Mention]:
    """Number-like strings and written-out addresses that touch no known mention."""
    found, ends = [], list(np.maximum.accumulate([e for _, _, e in known])) if known else []
    starts = [s for s, _, _ in known]

    def add(start: int, end: int, form: int, name: str) -> None:
        before = bisect_left(starts, end)
        if not before or ends[before - 1] <= start:
            found.append((start, OTHER, end, form, name))

    if _DIGITS.search(text):
        for m in _NUMBER.finditer(text):
            add(m.start(), m.end(), *_named(m[0]))
    floor = 0
    for m in _WRITTEN.finditer(text):
        start = _start_of_name(text, m.start(), floor)
        if start < m.start():
            add(start, m.end(), ADDRESS, f"{text[start:m.start()]}@{_DOT.sub('.', m[1] or m[2])}".lower())
            floor = m.end()
    return sorted(found)


def rewritten(label: int, value: str) -> str:
    """A known value in a form that no pattern knows."""
    style = crc32(value.encode()) % 3
    if label == EMAIL:
        return value.replace("@", (" at ", " (at) ", "[at]")[style])
    parts = _DIGITS.findall(value)
    if label == IP:
        return "-".join(parts)
    digits = "".join(parts)
    digits = digits[len(digits) % 2 + 1:] if label == PHONE else digits
    return "./("[style].join(digits[i:i + 4] for i in range(0, len(digits), 4))


def mentions(text: str) -> list[Mention]:
    """All mentions in order. Known ones carry their kind's label, others ``OTHER``."""
    known = known_mentions(text)
    return sorted([(s, k, e, ADDRESS if k == EMAIL else PARTS if k == IP else LONG, text[s:e].lower() if k == EMAIL else _named(text[s:e])[1]) for s, k, e in known]
                  + unknown_mentions(text, known))


def edges(found: list[Mention]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """(neighbours, skip edges). All mentions of one thing are linked to a known one, or else to the first."""
    hubs: dict[str, int] = {}
    for i, (_, label, _, _, name) in enumerate(found):
        if name not in hubs or label and not found[hubs[name]][1]:
            hubs[name] = i
    return [(i, i + 1) for i in range(len(found) - 1)], [(hubs[m[4]], i) for i, m in enumerate(found) if hubs[m[4]] != i]


def _samples(text: str, found: list[Mention]) -> Iterator[tuple]:
    """(label, form, label of the neighbour before, label of what a skip edge leads to); -1 for none."""
    before = -1
    linked = {i: found[hub][1] for hub, i in edges(found)[1]}
    for i, (start, label, end, form, _) in enumerate(found):
        if label:
            again = unknown_mentions(rewritten(label, text[start:end]), [])
            if len(again) == 1:
                yield label, again[0][3], before, label
                yield OTHER, again[0][3], before, -1
        elif linked.get(i, OTHER) == OTHER:
            yield OTHER, form, before, linked.get(i, -1)
        before = label


def fit(samples: list[tuple], steps: int = 400, rate: float = 1.0, decay: float = 1e-3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(forms, neighbours, skips): potentials by pseudo-likelihood of ``samples``, which are (label, form, before, linked, n).

    Each mention is predicted from its form and the labels around it. How often a sample occurs counts by its root,
    so that plain numbers don't drown the rest.
    """
    forms, near, skips = np.zeros((len(FORMS), LABELS)), np.zeros((LABELS, LABELS)), np.zeros((LABELS, LABELS))
    if samples:
        label, form, before, linked, n = np.array(samples).T
        weight = np.sqrt(n)[:, None] / np.sqrt(n).sum()
        around = [np.where(x[:, None] == np.arange(LABELS), 1.0, 0.0) for x in (before, linked)]
        own, wanted = np.eye(len(FORMS))[form], np.eye(LABELS)[label]
        for _ in range(steps):
            scores = own @ forms + around[0] @ near + around[1] @ skips
            chance = np.exp(scores - scores.max(axis=1, keepdims=True))
            miss = weight * (wanted - chance / chance.sum(axis=1, keepdims=True))
            forms += rate * len(FORMS) * (own.T @ miss - decay * forms)
            for table, x in zip((near, skips), around):
                step = x.T @ miss
                table += rate * len(FORMS) * ((step + step.T) / 2 - decay * table)
    return forms, near, skips


def label_chances(found: list[Mention], model: tuple[np.ndarray, np.ndarray, np.ndarray], rounds: int = 30) -> np.ndarray:
    """Each mention's chance of each label, from messages passed along all edges until they settle."""
    forms, near, skips = model
    label, form = np.array([m[1] for m in found]), np.array([m[3] for m in found])
    own = np.where((label > 0)[:, None], np.where(label[:, None] == np.arange(LABELS), 0.0, -50.0), forms[form])
    neighbours, linked = edges(found)
    pairs = np.array(neighbours + linked, np.int64).reshape(-1, 2)
    tables = np.repeat(np.stack([near, skips]), [len(neighbours), len(linked)], axis=0)
    source, target = np.concatenate([pairs, pairs[:, ::-1]]).T
    tables, back = np.concatenate([tables, tables]), np.roll(np.arange(2 * len(pairs)), len(pairs))
    sent = np.zeros((len(source), LABELS))
    for _ in range(rounds):
        heard = own.copy()
        np.add.at(heard, target, sent)
        scores = (heard[source] - sent[back])[:, :, None] + tables
        new = np.logaddexp.reduce(scores, axis=1)
        new -= new.max(axis=1, keepdims=True)
        settled = np.abs(new - sent).max(initial=0) < 1e-4
        sent = new
        if settled:
            break
    heard = own.copy()
    np.add.at(heard, target, sent)
    chance = np.exp(heard - heard.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


_MENTION = pa.struct([("start", pa.int64()), ("label", pa.int32()), ("end", pa.int64()), ("form", pa.int32()), ("name", pa.string())])
_SAMPLE = pa.struct([(c, pa.int32()) for c in ("label", "form", "before", "linked", "n")])


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k - 1]}:{s}:{e}" for s, k, e in spans)


def find_personal_data(df: DataFrame, key: str = "doc_id", text: str = "text", least_chance: float = 0.5) -> DataFrame:
    """``key``, n_email, n_ip, n_card, n_phone, base_sha256, spans and n_linked for every row of ``df``.

    The counts are of known patterns: e-mail addresses, IP addresses, card numbers with a right check digit, and phone
    numbers with a country code. ``spans`` lists ``kind:start:end`` in characters, end exclusive, by start and then
    kind; ``base_sha256`` is the hash of such a list of the known matches alone. The ``n_linked`` others are mentions
    that have a label with at least ``least_chance``. Null counts as empty; rows may repeat, and an empty table gives
    no rows. Time grows with a text's length, however many mentions it has.
    """
    of = df.schema[key].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, samples = [], []
            for value in batch.column(1):
                value = value.as_py() or ""
                own = mentions(value)
                found.append(own)
                samples.append([(*sample, n) for sample, n in Counter(_samples(value, own)).items()])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([[dict(zip(_MENTION.names, m)) for m in x] for x in found], pa.list_(_MENTION)),
                pa.array([[dict(zip(_SAMPLE.names, s)) for s in x] for x in samples], pa.list_(_SAMPLE))], names=["id", "found", "samples"])

    found = staged(df.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        read, f"id {of}, found array<struct<start:long,label:int,end:long,form:int,name:string>>, samples array<struct<label:int,form:int,before:int,linked:int,n:int>>"), "mentions")
    counts = found.select(F.inline("samples")).groupBy("label", "form", "before", "linked").agg(F.sum("n").alias("n"))
    model = fit([tuple(r) for r in counts.orderBy("label", "form", "before", "linked").collect()])  # under a thousand rows at any size

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for own in batch.column(1).to_pylist():
                own = [tuple(m.values()) for m in own]
                known = [m[:3] for m in own if m[1]]
                added = []
                if len(known) < len(own):
                    chances = label_chances(own, model)
                    added = [(m[0], int(c.argmax()), m[2]) for m, c in zip(own, chances) if not m[1] and c.argmax() and c.max() >= least_chance]
                kinds = Counter(k for _, k, _ in known)
                rows.append((*(kinds[k] for k in range(1, LABELS)), sha256(_listed(known).encode()).hexdigest(), _listed(sorted(known + added)), len(added)))
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
            columns = list(zip(*rows)) or [()] * 7
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], names=names)

    names = [key, *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_linked"]
    return found.select("id", "found").mapInArrow(judge, f"`{key}` {of}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_linked long")
