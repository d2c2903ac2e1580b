"""Personal data in text: e-mail and IP addresses, card and phone numbers, disguised forms included.

Plain forms are matched on the text itself. For disguised forms the text passes through transducers that
rewrite look-alike letters, spelled-out digits and "at"/"dot" wordings to their plain characters. Each
keeps, for every character it writes, the source characters that it came from, so a match in the
rewritten text gives a span of the original.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import map_texts
from quarry.plans import read

KINDS = ("email", "ip", "card", "phone")

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
DIGITS = re.compile(r"[0-9]([\x20-]?[0-9])+")
DIALLED = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[str, int, int]


def emails(text: str) -> list[Span]:
    """Addresses from left to right. Works outwards from each "@", so long runs of letters cost one pass."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    return found


def ips(text: str) -> list[Span]:
    """Four dotted numbers of at most 255; a longer dotted chain is read four numbers at a time."""
    found = []
    for chain in DOTTED.finditer(text):
        start, parts = chain.start(), chain.group().split(".")
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                found.append(("ip", start, end))
            start = end + 1
    return found


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the card-number checksum of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def cards(text: str) -> list[Span]:
    """Runs of 13 to 19 digits, single spaces or hyphens between them allowed, that pass the checksum."""
    found = []
    for m in DIGITS.finditer(text):
        digits = NOT_DIGIT.sub("", m.group()) if m.end() - m.start() >= 13 else ""
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    return found


def phones(text: str) -> list[Span]:
    """International numbers of 9 to 15 digits after a plus sign."""
    return [("phone", *m.span()) for m in DIALLED.finditer(text)
            if 9 <= len(NOT_DIGIT.sub("", m.group())) <= 15]


def plain_spans(text: str) -> list[Span]:
    """All plainly written personal data of a text, by kind and then by position."""
    return ((emails(text) if "@" in text else []) + (ips(text) if "." in text else [])
            + cards(text) + (phones(text) if "+" in text else []))


@dataclass
class Rewritten:
    """A text under rewriting: character ``i`` stands for source characters ``starts[i]:ends[i]``."""

    text: str
    starts: list[int]
    ends: list[int]

    @classmethod
    def of(cls, text: str) -> Rewritten:
        return cls(text, list(range(len(text))), list(range(1, len(text) + 1)))

    def rewrite(self, pattern: re.Pattern, plain) -> Rewritten:
        """Each match replaced by ``plain(match)``, whose characters all stand for the whole match."""
        parts, starts, ends, done = [], [], [], 0
        for m in pattern.finditer(self.text):
            new = plain(m)
            a, b = m.span()
            if new == m.group():
                continue
            parts += [self.text[done:a], new]
            starts += self.starts[done:a] + [self.starts[a]] * len(new)
            ends += self.ends[done:a] + [self.ends[b - 1]] * len(new)
            done = b
        return Rewritten("".join([*parts, self.text[done:]]), starts + self.starts[done:], ends + self.ends[done:])


# Cyrillic and Greek letters that look like the Latin letter below them, and separators used as dots.
LOOKALIKES = dict(zip(
    "АВЕКМНОРСТХУаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧονρ。․﹒﹫∙",
    "ABEKMHOPCTXYaeopcyxijsdqwABEZHIKMNOPTYXovp...@."))
INVISIBLE = "­​‌‍⁠﻿"
DISGUISED_CHARACTER = re.compile(f"[{''.join(LOOKALIKES)}{INVISIBLE}٠-٩۰-۹！-～]")

DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
ANY_DIGIT = "|".join(DIGIT_WORDS)
SPELLED = re.compile(rf"(?i)(?<![^\W_])(?:{ANY_DIGIT})(?:[\x20-]?(?:{ANY_DIGIT}))*(?![^\W_])")
DIGIT_WORD = re.compile(rf"(?i)({ANY_DIGIT})[\x20-]?")
# A spelled digit beside another digit, as in every number with spelled digits; for lower-case texts.
NUMBER = re.compile(rf"(?:{ANY_DIGIT})[\x20().-]*(?:dot[\x20)]*)?(?:[0-9]|{ANY_DIGIT})|[0-9][\x20().-]*(?:dot[\x20)]*)?(?:{ANY_DIGIT})")
# Runs of so many spelled digits are hardly prose.
LONG_RUN = 9

# "name (at) host [dot] org" and "name at host dot org"; bare words also need one of these last labels: the
# country codes and the common generic ones.
LAST_LABELS = """
    ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bv bw by bz
    ca cc cd cf cg ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr
    ga gb gd ge gf gg gh gi gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it
    je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc li lk lr ls lt lu lv ly ma mc md me mg mh mk ml mm mn mo
    mp mq mr ms mt mu mv mw mx my mz na nc ne nf ng ni nl no np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py
    qa re ro rs ru rw sa sb sc sd se sg sh si sj sk sl sm sn so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn
    to tr tt tv tw tz ua ug uk us uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw
    com org net edu gov mil int info biz name pro mobi asia cat coop aero museum jobs travel tel post arpa
    app dev xyz online site website web shop store tech cloud blog club live life news email agency digital solutions
    services company group world today space top icu page link media studio design art global network systems
    """.split()
# Last labels that are also common English words, and words that no host starts with: "look at the dot in it".
WORD_LABELS = """am as at be by do in is it me my no so to us
    int name pro cat jobs travel post online site web shop store live life news email company group world today
    space top page link media studio design art global network systems services solutions club digital""".split()
NOT_HOSTS = "a an the this that each every any some no one another which what my your his her its our their".split()
BRACKETED = re.compile(r"(?i)\x20?[(\[{<]\x20?(at|dot)\x20?[)\]}>]\x20?")
BRACKET = re.compile(r"[(\[{<]\x20?(?:at|dot)\x20?[)\]}>]")
WORDED = re.compile(
    rf"(?i)(?<=[A-Za-z0-9])\x20at\x20(?!(?:{'|'.join(NOT_HOSTS)})\x20dot\x20(?:{'|'.join(WORD_LABELS)})(?![^\W_]))"
    rf"(?=(?:[A-Za-z0-9-]+(?:\x20dot\x20|\.))*[A-Za-z0-9-]+\x20dot\x20(?:{'|'.join(LAST_LABELS)})(?![^\W_]))")
WORDED_DOT = re.compile(r"(?i)(?<=[A-Za-z0-9])\x20dot\x20(?=[A-Za-z0-9-])")
NUMBER_DOT = re.compile(r"(?i)(?<=[0-9])\x20dot\x20(?=[0-9])")


def plain_character(m: re.Match) -> str:
    """The plain form of one disguised character: a look-alike, a digit or full-width form, or nothing."""
    c = m.group()
    return "" if c in INVISIBLE else LOOKALIKES.get(c) or unicodedata.normalize("NFKC", c)


def spelled_digits(m: re.Match, least: int) -> str:
    """A run of spelled digits as digits, if it has ``least`` of them."""
    digits = [str(DIGIT_WORDS.index(w.lower())) for w in DIGIT_WORD.findall(m.group())]
    return "".join(digits) if len(digits) >= least else m.group()


def dotted_address(r: Rewritten) -> Rewritten:
    """At/dot wordings as their characters. " dot " is rewritten between digits and in texts that then hold an "@"."""
    r = r.rewrite(BRACKETED, lambda m: "@" if m.group(1).lower() == "at" else ".").rewrite(WORDED, lambda m: "@")
    return r.rewrite(WORDED_DOT if "@" in r.text else NUMBER_DOT, lambda m: ".")


def joined_ranges(ranges: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that ``ranges`` cover, in order and without overlaps."""
    starts, ends = [], []
    for start, end in sorted(ranges):
        if ends and start < ends[-1]:
            ends[-1] = max(end, ends[-1])
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def meets(joined: tuple[list[int], list[int]], start: int, end: int) -> bool:
    """Whether the range from ``start`` to ``end`` overlaps one of :func:`joined_ranges`."""
    before = bisect_left(joined[0], end)
    return before > 0 and joined[1][before - 1] > start


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Personal data that only the rewritten text shows, as spans of ``text``; none overlaps ``plain``.

    Every spelled digit is rewritten first. As one that is prose can spoil the number beside it ("one" before
    a card number), the text is searched again with only long runs rewritten.
    """
    r = Rewritten.of(text) if (odd := not text.isascii() and DISGUISED_CHARACTER.search(text)) else None
    if odd:
        r = r.rewrite(DISGUISED_CHARACTER, plain_character)
    lower = (r.text if odd else text).lower()
    worded = " dot " in lower or BRACKET.search(lower)
    spelled = any(w in lower for w in DIGIT_WORDS) and NUMBER.search(lower)
    if not (worded or spelled or odd):
        return []
    r = r or Rewritten.of(text)
    found = []
    for least in (1, LONG_RUN) if spelled else (None,):
        new = r.rewrite(SPELLED, lambda m: spelled_digits(m, least)) if spelled else r
        if worded:
            new = dotted_address(new)
        if new.text == text:
            continue
        taken = joined_ranges([(a, b) for _, a, b in (*plain, *found)])
        for kind, a, b in plain_spans(new.text):
            start, end = new.starts[a], new.ends[b - 1]
            if text[start:end] != new.text[a:b] and not meets(taken, start, end):
                found.append((kind, start, end))
    return found


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The plain and the disguised personal data of a text."""
    plain = plain_spans(text)
    return plain, disguised_spans(text, plain)


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id and ``spans`` of personal data in the whole text.

    A span has its kind, start and end in characters (end exclusive) and whether it was ``disguised``.
    Null and empty texts have no spans; repeated rows and null ids are searched like any other row; an
    empty table gives an empty result. Extra columns are ignored.
    """
    def search(texts: list[str]) -> list[tuple]:
        out = []
        for t in texts:
            plain, disguised = find_spans(t or "")
            out.append(([{"kind": k, "start": a, "end": b, "disguised": d}
                         for d, spans in ((False, plain), (True, disguised)) for k, a, b in spans],))
        return out

    return map_texts(docs, "spans array<struct<kind: string, start: long, end: long, disguised: boolean>>",
                     lambda: search, (doc_id,), text)


def mask_text(text: str) -> str:
    """``text`` with each span of personal data replaced by its kind in angle brackets, as ``<email>``."""
    parts, done = [], 0
    for start, end, kind in sorted((a, b, k) for spans in find_spans(text) for k, a, b in spans):
        if end <= done:
            continue
        parts += [text[done:max(start, done)], f"<{kind}>" if start >= done else ""]
        done = end
    return "".join([*parts, text[done:]])


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the personal data of ``text`` masked; other columns, null texts and row count unchanged."""
    others = tuple(c for c in docs.columns if c != text)
    masked = map_texts(docs, f"`{text}` string", lambda: lambda texts: [(t and mask_text(t),) for t in texts],
                       others, text)
    return masked.select(*[F.col(f"`{c}`") for c in docs.columns])


def written_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span by kind and then start, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        F.array_position(kinds, s["kind"]).alias("order"), s["start"].alias("start"), s["end"].alias("end"),
        s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document's personal data: plain spans counted by kind and digested, and all spans written out."""
    plain = F.filter("spans", lambda s: ~s["disguised"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return find_personal_data(read(spark, root, "documents")).select(
        "doc_id", *counts, F.sha2(written_spans(plain), 256).alias("base_sha256"),
        written_spans(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["disguised"])).cast("long").alias("n_disguised"))
