"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Data in the usual notations are found by patterns.  People also write them in
other ways (``jane at example dot org``, ``10[.]0[.]0[.]7``, phone numbers
without a country code).  A linear-chain conditional random field finds these:
it sees the shapes of words, such as ``(d3) d3-d4``, a few words around them,
and which kind of word follows which.  It is trained here on a small table of
marked sentences.  What it finds counts if its characters make valid data and
no pattern has found them already.
"""

from __future__ import annotations

import ipaddress
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPAN_TYPE = "array<struct<kind: string, start: int, end: int, usual: boolean>>"

#: Sentences to learn from; braces mark data of a kind.  All people, numbers
#: and addresses are invented.
EXAMPLES = """
Write to {email jane at example dot org} for a copy.
You can reach me at {email tom.fields(at)example.com} or in the office.
Mail: {email k_moreau [at] example [dot] fr}
Questions go to {email press AT example DOT net} before Friday.
Contact {email sales[at]example[dot]co[dot]uk} for prices.
Bitte an {email info(at)beispiel(dot)de} schreiben.
Escriba a {email ana punto ruiz arroba ejemplo punto es} hoy.
My address is {email lee dot park at mail dot example dot com}, thanks.
Send it to {email bob@example dot com} please.
Tickets: {email help(at)shop.example.com} around the clock.
Or use {email office[at]example.com} for that.
Wenden Sie sich an {email karla(at)beispiel(dot)de} oder das Büro.
Ask {email mia[at]example[dot]org}.
Try {email sam at web dot test} or ask at the desk.
It is {email nora dot hale at post dot test} now.
See me or {email li at lab dot uni dot test} about it.
Reply: {email max dot otto at firm dot test}.
Richtig ist {email eva punkt kurz at amt punkt test} seit Mai.
The host {ip 10[.]0[.]0[.]7} sent the traffic.
Block {ip 192[.]0[.]2[.]44} and {ip 198[.]51[.]100[.]9} at once.
The server at {ip 203(.)0(.)113(.)5} was down.
Requests came from {ip 2001:db8::8a2e:370:7334} all night.
Its address is {ip fe80::1ff:fe23:4567:890a} on this link.
Ping {ip 2001:0db8:85a3:0000:0000:8a2e:0370:7334} first.
Card {card 4111.1111.1111.1111} was charged twice.
Pay with {card 5500/0000/0000/0004} until May.
My card number is {card 4111_1111_1111_1111} and it works.
Kreditkarte {card 3400.000000.00009} ist gesperrt.
Call {phone (212) 555-0187} after six.
Phone: {phone 212-555-0142}
Tel. {phone 030 5550 1234} oder per Post.
Her number is {phone 415.555.0199} at work.
Call me on {phone (020) 7946 0958} or {phone 020 7946 0123} today.
Telefon {phone 089/5550 4321} von acht bis zwei.
Appelez le {phone 01 55 50 12 34} avant midi.
Teléfono {phone 915 550 123} por la tarde.
Fax {phone 212 555 0111}, mobile {phone 0171 5550987}.
We met at the station at noon and left at ten.
Look at the dot on the map, not at the line.
He was at home. The dot at the end is missing.
The report has 212 pages, 14 tables and 3 maps.
In 2019 and 2020 the price rose from 12.50 to 13.75 a piece.
Version 10.4.2 came out on 12.03.2021 at 10:45.
Order 4111111111111112 was sent on 2021-03-12.
Chapters 3-7 cover the years 1914-1918 and 1939-1945.
The score was 21-15, 18-21 and 21-19 after 90 minutes.
About 1,250,000 people live there, 3.5 % more than in 2010.
The ratio 1:2:4 is common, see section 4.2.1 (page 12).
ISBN 978-3-16-148410-0 costs 15.99 in all shops.
Item 12/2044/17 weighs 250 g and costs $ 19.
token = "9f86d081884c7d659a2feaa0c55ad015" must stay secret.
Numbers such as 8837461 and 1234567890 mean nothing here.
a | b | 10 | 20 | 30 | 400 | total | 460 |
The std::vector and foo::bar names are code, x[0][1] too.
Results: 12 555 0187 3 4 55 601 in this order.
Der Zug um 12:30 hat 15 Minuten Verspätung.
Le prix est de 1 250 000 euros en 2020.
El punto de partida pesa una arroba y media.
This is a long sentence without anything to find, only words and more words.
"""

_LOCAL = r"A-Za-z0-9._%+-"
_HOST = r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
#: Runs of characters are entered at their first one only, so that a long run
#: without data is read once.
_EMAIL = re.compile(rf"(?<![{_LOCAL}])[{_LOCAL}]++{_HOST}")
_EMAIL_HERE = re.compile(rf"[{_LOCAL}]++{_HOST}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_NAMES = re.compile(r"x(?:[._-]x)+")

#: Signs around a word that do not belong to the data in it.
_AROUND = "\"'“”„«».,;:!?…<>|"
#: Words that stand for signs in written-out addresses.
_SIGNS = {"at": "@", "arroba": "@", "dot": ".", "punto": ".", "punkt": "."}
_SIGN_WORDS = re.compile(r"\s*[\[({]\s*(\.|@|at|dot)\s*[\])}]\s*|\s+(at|arroba|dot|punto|punkt)\s+", re.IGNORECASE)


def is_card(text: str) -> bool:
    """12 to 19 digits whose check digit is right (Luhn)."""
    digits = [int(d) for d in _NOT_DIGITS.sub("", text)]
    if not 12 <= len(digits) <= 19:
        return False
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def is_phone(text: str) -> bool:
    return 9 <= len(_NOT_DIGITS.sub("", text)) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    found = _EMAIL.search(text) if "@" in text else None
    while found:
        yield found.span()
        # The next address may begin right where this one ends.
        found = _EMAIL_HERE.match(text, found.end()) or _EMAIL.search(text, found.end())


def usual_spans(text: str) -> list[tuple[int, str, int]]:
    """Start, kind and end of data in the usual notations, by start and then
    by the order of KINDS.  Kinds may overlap."""
    found = [(start, 0, end) for start, end in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if max(map(_number, m[0].split("."))) <= 255]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if len(m[0]) >= 12 and is_card(m[0])]
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if is_phone(m[0])]
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def _number(digits: str) -> int:
    """The number that digits make, or 999 if they are many."""
    digits = digits.lstrip("0")
    return int(digits or 0) if len(digits) < 4 else 999


def is_valid(kind: str, text: str) -> bool:
    """Whether text in any notation makes data of a kind."""
    if kind == "card":
        return is_card(text)
    if kind == "phone":
        return is_phone(text)
    plain = _SIGN_WORDS.sub(lambda m: _SIGNS.get((m[1] or m[2]).lower(), m[1]), text)
    if kind == "email":
        return _EMAIL_HERE.fullmatch(plain) is not None
    try:
        return ipaddress.ip_address(plain) is not None
    except ValueError:
        return False


@lru_cache(maxsize=1 << 16)
def word_shape(word: str) -> tuple[str, str, str]:
    """A word's shape with the lengths of its numbers; its shape without them,
    where names such as ``x.x-x`` count as one word; and the word itself if it
    is short and has letters only."""
    core = word.strip(_AROUND)
    if core.isalpha():
        return "x", "x", core.lower() if len(core) < 10 else ""
    parts = [(kind, len(list(run))) for kind, run in groupby(core[:60], _character)]
    exact = "".join(f"d{size}" if kind == "d" else kind for kind, size in parts)
    return exact, _NAMES.sub("x", "".join(kind for kind, _ in parts)), ""


def _character(c: str) -> str:
    return "d" if c in "0123456789" else "x" if c.isalpha() else c


@dataclass
class SpanModel:
    """``own``, ``before`` and ``after`` weigh the features of a word, of the
    word before it and of the word after it, by label; ``follow`` scores each
    label after each.  Label 0 is other text; each kind has one label for its
    first word and one for the others."""

    features: dict[str, int]
    own: np.ndarray
    before: np.ndarray
    after: np.ndarray
    follow: np.ndarray
    rows: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray = field(default_factory=lambda: np.zeros((0, 3, 2 * len(KINDS) + 1)))
    known: dict[tuple, int] = field(default_factory=dict)

    def __getstate__(self):
        return {**self.__dict__, "rows": {}, "known": {}, "scores": self.scores[:0]}

    def _row(self, word: str) -> int:
        """The row of ``scores`` for a word; words alike in all features share one."""
        places = tuple(self.features.get(name, -1) for name in feature_names(word))
        if places not in self.known:
            seen = [p for p in places if p >= 0]
            self.known[places] = len(self.scores)
            added = np.stack([w[seen].sum(axis=0) for w in (self.own, self.before, self.after)])
            self.scores = np.concatenate([self.scores, added[None]])
        if len(self.rows) > 1 << 18:
            self.rows.clear()
        self.rows[word] = self.known[places]
        return self.rows[word]

    def emissions(self, words: list[str]) -> np.ndarray:
        """Scores of each label for each word of a text."""
        rows = list(map(self.rows.get, words))
        if None in rows:
            rows = [self._row(w) if r is None else r for r, w in zip(rows, words)]
        rows = np.array(rows)
        found = self.scores[rows, 0]
        found[1:] += self.scores[rows[:-1], 1]
        found[:-1] += self.scores[rows[1:], 2]
        return found

    def label(self, scores: np.ndarray) -> np.ndarray:
        """Best labels of a sequence of words between other text.

        ``gain`` bounds what a word can add to a stretch of data, compared to
        calling all of it other text.  Words, nearly all of a text, that lie in
        no stretch whose bounds add up to enough are other text in any case.
        They cut the sequence, and Viterbi decoding labels all pieces between
        them together.
        """
        follow = self.follow - self.follow[0, 0]
        inner = follow[1:, 1:].max(axis=0)
        gain = (scores[:, 1:] - scores[:, :1] + inner).max(axis=1)
        enough = -(follow[0, 1:] - inner).max() - follow[1:, 0].max()
        total = np.concatenate([[0], np.cumsum(gain)])
        lowest = np.minimum.accumulate(total)[:-1]
        highest = np.maximum.accumulate(total[:0:-1])[::-1]
        open_ = np.flatnonzero(highest - lowest > enough - 1e-6)
        labels = np.zeros(len(scores), np.int64)
        if len(open_):
            pieces = np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1)
            pieces.sort(key=len, reverse=True)
            for piece, found in zip(pieces, self._decode([scores[piece] for piece in pieces])):
                labels[piece] = found
        return labels

    def _decode(self, pieces: list[np.ndarray]) -> list[np.ndarray]:
        """Viterbi decoding of pieces, the longest first, step by step."""
        sizes = np.array([len(p) for p in pieces])
        best = self.follow[0] + np.stack([p[0] for p in pieces])
        back = []
        for step in range(1, sizes[0]):
            active = int(np.searchsorted(-sizes, -step))
            paths = best[:active, :, None] + self.follow
            back.append(paths.argmax(axis=1))
            best[:active] = paths.max(axis=1) + np.stack([p[step] for p in pieces[:active]])
        states = (best + self.follow[:, 0]).argmax(axis=1)
        found = []
        for i, size in enumerate(sizes):
            labels = [int(states[i])]
            for step in range(size - 2, -1, -1):
                labels.append(int(back[step][i, labels[-1]]))
            found.append(np.array(labels[::-1]))
        return found

    def spans(self, text: str) -> list[tuple[int, str, int]]:
        """Start, kind and end of valid data that the model finds in a text."""
        words = text.split()
        if not words:
            return []
        labels = self.label(self.emissions(words))
        marked = np.flatnonzero(labels)
        if not len(marked):
            return []
        places = [m.span() for m in re.finditer(r"\S+", text)]
        found = []
        for i in marked:
            kind, inner = KINDS[(labels[i] - 1) // 2], (labels[i] - 1) % 2
            if inner and found and found[-1][:2] == (i - 1, kind):
                found[-1] = (i, kind, found[-1][2])
            else:
                found.append((i, kind, i))
        result = []
        for last, kind, first in found:
            start, end = places[first][0], places[last][1]
            part = text[start:end]
            start += len(part) - len(part.lstrip(_AROUND))
            end -= len(part) - len(part.rstrip(_AROUND))
            if start < end and is_valid(kind, text[start:end]):
                result.append((start, kind, end))
        return result


def feature_names(word: str) -> tuple[str, ...]:
    exact, short, letters = word_shape(word)
    return ("any", f"exact {exact}", f"short {short}", f"word {letters}")


def read_examples(sentences: Iterable[str]) -> list[tuple[list[str], list[int]]]:
    """Words and labels of sentences with marked data."""
    examples = []
    for sentence in sentences:
        words, labels = [], []
        # Signs right behind marked data belong to its last word.
        for part in re.finditer(r"\{(\w+) ([^}]*)\}([^{\s]*)|[^{]+", sentence):
            own = (part[2] + part[3] if part[1] else part[0]).split()
            first = 2 * KINDS.index(part[1]) + 1 if part[1] else 0
            words += own
            labels += [first + (i > 0 and first > 0) for i in range(len(own))]
        if words:
            examples.append((words, labels))
    return examples


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    return np.logaddexp.reduce(values, axis=axis)


def fit_spans(sentences: Iterable[str] = EXAMPLES.splitlines(), steps: int = 250) -> SpanModel:
    """Fit the model to sentences whose data stand in braces after their kind,
    by gradient ascent on the likelihood of their labels."""
    examples = read_examples(sentences)
    names = sorted({name for words, _ in examples for word in words for name in feature_names(word)} - {"word "})
    features = {name: i for i, name in enumerate(names)}
    count, longest, width = len(examples), max(len(w) for w, _ in examples), 2 * len(KINDS) + 1
    x = np.zeros((longest + 2, count, len(features)))
    truth = np.zeros((longest + 2, count), np.int64)
    real = np.zeros((longest + 2, count), bool)
    for i, (words, labels) in enumerate(examples):
        truth[1 : len(words) + 1, i] = labels
        real[1 : len(words) + 1, i] = True
        for t, word in enumerate(words, 1):
            x[t, i, [features[name] for name in feature_names(word) if name in features]] = 1
    wanted = np.eye(width)[truth]
    # Sentences stand between other text, which the words beyond them are.
    outside = np.where(np.arange(width) == 0, 0.0, -1e9)
    values = [np.zeros((len(features), width)) for _ in range(3)] + [np.zeros((width, width))]
    moments = [np.full_like(v, 1e-3) for v in values]
    near = [x[1:-1], x[:-2], x[2:]]
    for _ in range(steps):
        own, before, after, follow = values
        score = np.full((longest + 2, count, width), outside)
        score[1:-1] = np.where(real[1:-1, :, None], near[0] @ own + near[1] @ before + near[2] @ after, outside)
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, longest + 2):
            ahead[t] += _log_sum(ahead[t - 1][:, :, None] + follow, 1)
            u = longest + 1 - t
            behind[u] = _log_sum(follow + (score[u + 1] + behind[u + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)[:, None]
        miss = (wanted - np.exp(ahead + behind - total))[1:-1] * real[1:-1, :, None]
        pairs = np.exp(ahead[:-1, :, :, None] + follow + (score[1:] + behind[1:])[:, :, None, :] - total[:, :, None])
        ups = [np.einsum("tnf,tnk->fk", part, miss, optimize=True) for part in near]
        ups.append(np.einsum("tnj,tnk->jk", wanted[:-1], wanted[1:]) - pairs.sum(axis=(0, 1)))
        for value, moment, up in zip(values, moments, ups):
            up -= 0.003 * value
            moment *= 0.9
            moment += 0.1 * up**2
            value += 0.05 * up / np.sqrt(moment + 1e-6)
    return SpanModel(features, *values)


def find_personal_data(text: str, model: SpanModel) -> list[dict]:
    """All data in a text, by start and then by the order of KINDS."""
    usual = usual_spans(text)
    starts = [start for start, _, _ in usual]
    reach = list(accumulate((end for _, _, end in usual), max))
    found = [(start, KINDS.index(kind), end, True) for start, kind, end in usual]
    for start, kind, end in model.spans(text):
        earlier = bisect_left(starts, end)
        if not earlier or reach[earlier - 1] <= start:
            found.append((start, KINDS.index(kind), end, False))
    return [dict(kind=KINDS[k], start=s, end=e, usual=u) for s, k, e, u in sorted(found)]


def personal_data(text: Column, model: SpanModel) -> Column:
    """Personal data in each text: ``kind``, ``start`` and ``end`` (in
    characters, exclusive) and whether it is in a ``usual`` notation, found by
    its pattern.  Null, empty and clean texts have an empty array."""

    @F.arrow_udf(SPAN_TYPE)
    def search(texts: pa.Array) -> pa.Array:
        found = [find_personal_data(t.as_py() or "", model) for t in texts]
        each = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("usual", pa.bool_())])
        return pa.array(found, pa.list_(each))

    return search(text)
