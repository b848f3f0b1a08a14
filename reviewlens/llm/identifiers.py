"""Find personal identifiers in texts, disguised ones included.

E-mail addresses, IP addresses, card numbers and phone numbers are found as they
are usually written.  Texts that could hold disguised ones are rewritten step by
step into plain ones: look-alike characters, then spelled-out ``at`` and ``dot``,
then spelled-out digits.  Every rewritten character remembers the stretch of the
source that it stands for, so what is found in the plain text has its place in
the source.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reviewlens.llm.batches import add_columns
from reviewlens.llm.words import text_slices

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "A-Za-z0-9._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(f"[{_LOCAL}]*+")
# A run of digits is tried from its first one only, so long runs take no longer than others.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){12,}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Characters of other scripts that look like these letters.
LOOKALIKES = {
    "a": "аɑα", "b": "Ьƅ", "c": "сϲ", "d": "ԁ", "e": "еҽ", "g": "ɡ", "h": "һ", "i": "іıι", "j": "јϳ", "k": "к", "l": "ӏ", "m": "м",
    "n": "ո", "o": "оοօ", "p": "рρ", "q": "ԛ", "s": "ѕ", "t": "т", "u": "υս", "v": "ѵν", "w": "ԝ", "x": "хχ", "y": "уү", "z": "ᴢ",
    "A": "АΑ", "B": "ВΒ", "C": "СϹ", "E": "ЕΕ", "H": "НΗ", "I": "ІΙ", "J": "Ј", "K": "КΚ", "M": "МΜ", "N": "Ν", "O": "ОΟ", "P": "РΡ",
    "S": "Ѕ", "T": "ТΤ", "X": "ХΧ", "Y": "ΥҮ", "Z": "Ζ", ".": "․。", "+": "➕",
}
#: Digits in English, German, French and Spanish.
DIGIT_WORDS = {
    "0": "zero oh null zéro cero", "1": "one eins un uno", "2": "two zwei deux dos", "3": "three drei trois tres", "4": "four vier quatre cuatro",
    "5": "five fünf cinq cinco", "6": "six sechs seis", "7": "seven sieben sept siete", "8": "eight acht huit ocho", "9": "nine neun neuf nueve",
}
#: Ends of domain names that make an address out of plain words.
DOMAIN_ENDS = set("com org net edu gov mil int info biz io co ai app dev me tv eu us uk ca au nz de at ch fr be nl es pt it mx ar br in jp cn ru pl se no dk fi ie".split())

_DIGITS = {word: digit for digit, words in DIGIT_WORDS.items() for word in words.split()}
_DIGIT = "(?:" + "|".join(sorted(_DIGITS, key=len, reverse=True)) + ")"
_AT, _DOT, _PLUS = "(?:at|arroba|ät)", "(?:dot|punkt|punto|point)", "(?:plus|más)"
_OPEN, _CLOSE = r"\s{0,3}[\[({<]\s{0,3}", r"\s{0,3}[\])}>]\s{0,3}"
_GAP = r"\s{1,3}"
#: Addresses whose ``@`` or dots may be written otherwise.
_ADDRESS = re.compile(
    rf"(?<![{_LOCAL}])(?P<local>[{_LOCAL}]++(?:(?:{_OPEN}{_DOT}{_CLOSE}|{_GAP}{_DOT}{_GAP})[{_LOCAL}]++){{0,3}})"
    rf"(?P<at>{_OPEN}(?:{_AT}|@){_CLOSE}|{_GAP}{_AT}{_GAP}|\s{{0,3}}@\s{{0,3}})"
    rf"(?P<domain>[A-Za-z0-9-]++(?:(?:{_OPEN}(?:{_DOT}|\.){_CLOSE}|{_GAP}{_DOT}{_GAP}|\.)[A-Za-z0-9-]++){{1,6}})",
    re.I,
)
_DOTS = re.compile(rf"{_OPEN}(?:{_DOT}|\.){_CLOSE}|{_GAP}{_DOT}{_GAP}", re.I)
#: Numbers with at least three digits in words.
_NUMBER = re.compile(
    rf"(?<!\w)(?:{_PLUS}{_GAP})?(?:[0-9]++(?:{_GAP}|[-.,]\s?|{_GAP}{_DOT}{_GAP})){{0,6}}{_DIGIT}(?!\w)"
    rf"(?:(?:{_GAP}|[-.,]\s?|{_GAP}{_DOT}{_GAP})(?:{_DIGIT}(?!\w)|[0-9]++)){{2,}}+",
    re.I,
)
_NUMBER_PART = re.compile(rf"(?P<plus>{_PLUS}\s*)|(?P<dot>\s*(?<!\w){_DOT}(?!\w)\s*|\.)|(?P<digit>{_DIGIT})(?!\w)|(?P<gap>[\s,-]+)", re.I)
_LETTER_DIGIT = re.compile(r"(?<![A-Za-z])[OoIl](?=[0-9])|(?<=[0-9])[OoIl](?![A-Za-z])")
#: Fewest digits of a phone number without ``+`` whose digits are mostly words.
_SPELLED_PHONE = re.compile(r"(?<![0-9])[0-9]{10,15}(?![0-9])")


def _passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def plain_identifiers(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of all identifiers that are written plainly, in this order."""
    found = []
    at = text.find("@")
    last = 0
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            last = domain.end()
            found.append((0, start, last))
        at = text.find("@", max(at + 1, last))
    for m in _IP.finditer(text):
        if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if len(digits) <= 19 and _passes_luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


_LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


@cache
def _plain_characters() -> dict[str, str]:
    """Character to the plain one it stands for; invisible ones to nothing."""
    table = {}
    for code in (*range(0x80, 0x10000), *range(0x1D400, 0x1D800)):
        character = chr(code)
        kind = unicodedata.category(character)
        plain = unicodedata.normalize("NFKC", character)
        if kind == "Cf":
            table[character] = ""
        elif kind == "Zs":
            table[character] = " "
        elif kind == "Pd":
            table[character] = "-"
        elif kind == "Nd":
            table[character] = str(unicodedata.decimal(character))
        elif len(plain) == 1 and plain < "\x7f" and kind != "Cs":
            table[character] = plain
    return table | {c: plain for plain, others in LOOKALIKES.items() for c in others}


@cache
def _odd_characters() -> str:
    """The characters of the table as a character class."""
    codes = sorted(map(ord, _plain_characters()))
    ranges, start = [], codes[0]
    for code, after in zip(codes, [*codes[1:], None]):
        if after != code + 1:
            ranges.append(f"{chr(start)}-{chr(code)}")
            start = after
    return "[" + "".join(ranges) + "]"


#: What every text with a plain identifier has; it costs less to look for than the identifiers.
_PLAIN_SIGNS = r"[a-z0-9._%+-]@[a-z0-9-]|[0-9]\.[0-9]+\.[0-9]+\.[0-9]|[0-9](?:[ -]?[0-9]){12}|\+[0-9][ ().0-9-]"


@cache
def _signs() -> str:
    """What every text with a disguised identifier has."""
    word = f"(?:{_DIGIT}|[0-9]+)"
    gap = rf"[\s,.-]+(?:{_DOT}[\s]+)?"
    return "|".join([
        f"(?-i:{_odd_characters()})",
        rf"[\[({{<]\s*(?:{_AT}|{_DOT}|[@.])\s*[\])}}>]",
        rf"\s{_DOT}\s",
        r"\s@|@\s",
        rf"[0-9._][a-z0-9._%+-]*\s+{_AT}\s+[a-z0-9-]+\.[a-z0-9]|[a-z][._][a-z0-9._%+-]+\s+{_AT}\s+[a-z0-9-]+\.[a-z0-9]",
        rf"{_DIGIT}{gap}{word}{gap}{word}",
        r"[0-9][OoIl](?:[^a-z]|$)|(?:[^a-z]|^)[OoIl][0-9]",
    ])


@dataclass
class View:
    """A rewritten text; character ``i`` stands for ``start[i]:end[i]`` of the source."""

    text: str
    start: list[int]
    end: list[int]

    @classmethod
    def of(cls, text: str) -> View:
        return cls(text, list(range(len(text))), list(range(1, len(text) + 1)))

    def rewrite(self, edits: Iterator[tuple[int, int, str]]) -> View:
        """Put other characters in place of stretches, given in order and apart."""
        text, start, end, at = [], [], [], 0
        for a, b, new in edits:
            text += [self.text[at:a], new]
            start += [*self.start[at:a], *[self.start[a]] * len(new)]
            end += [*self.end[at:a], *[self.end[b - 1]] * len(new)]
            at = b
        return View("".join([*text, self.text[at:]]), start + self.start[at:], end + self.end[at:]) if at else self


def _characters(view: View) -> Iterator[tuple[int, int, str]]:
    """Look-alike characters become plain ones."""
    table = _plain_characters()
    for m in re.finditer(_odd_characters(), view.text):
        yield *m.span(), table[m[0]]


def _addresses(view: View) -> Iterator[tuple[int, int, str]]:
    """``at`` and ``dot`` become signs where they make an address.

    Between plain words they do so only if the last word ends domain names, and
    before a plainly written domain only if the first is no ordinary word.
    """
    for m in _ADDRESS.finditer(view.text):
        sign = not m["at"].strip().isalpha()
        spelled = bool(_DOTS.search(m["domain"]))
        words = re.split(r"[^A-Za-z0-9-]+", m["domain"])
        name = re.search(r"[a-z]", m["local"], re.I) and re.search(r"[0-9_]|[a-z]\.[a-z]|\s", m["local"], re.I)
        if not sign and (words[-1].lower() not in DOMAIN_ENDS or words[0].lower() in _ARTICLES or not (spelled or name)):
            continue
        if sign and m["at"].strip() == "@" and m["at"] != "@" and words[-1].lower() not in DOMAIN_ENDS:
            continue
        yield from ((m.start("local") + d.start(), m.start("local") + d.end(), ".") for d in _DOTS.finditer(m["local"]))
        yield *m.span("at"), "@"
        yield from ((m.start("domain") + d.start(), m.start("domain") + d.end(), ".") for d in _DOTS.finditer(m["domain"]))


_ARTICLES = {"the", "a", "an", "this", "that", "each", "every", "any", "some", "no"}


def _numbers(view: View) -> Iterator[tuple[int, int, str]]:
    """Digits in words become digits, without what stands between them."""
    for m in _NUMBER.finditer(view.text):
        for part in _NUMBER_PART.finditer(view.text, *m.span()):
            new = {"plus": "+", "dot": ".", "gap": ""}.get(part.lastgroup)
            yield *part.span(), _DIGITS[part[0].lower()] if new is None else new


def _letter_digits(view: View) -> Iterator[tuple[int, int, str]]:
    """``O`` and ``l`` beside digits become digits."""
    for m in _LETTER_DIGIT.finditer(view.text):
        yield *m.span(), "0" if m[0] in "Oo" else "1"


#: The steps from a disguised text to a plain one.
STEPS: tuple[Callable[[View], Iterator[tuple[int, int, str]]], ...] = (_characters, _addresses, _numbers, _letter_digits)


def disguised_identifiers(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of the identifiers that show once the text is rewritten, plain ones among them.

    Ten to fifteen digits without ``+`` count as a phone number if at least
    half of them are words: nobody writes other numbers so.
    """
    view = View.of(text)
    for step in STEPS:
        view = view.rewrite(step(view))
    found = plain_identifiers(view.text)
    for m in _SPELLED_PHONE.finditer(view.text):
        words = sum(view.end[i] - view.start[i] > 1 for i in range(*m.span()))
        if 2 * words >= len(m[0]) and not any(a <= m.start() and m.end() <= b for _, a, b in found):
            found.append((3, *m.span()))
    return [(kind, view.start[a], view.end[b - 1]) for kind, a, b in found]


IDENTIFIERS = T.ArrayType(
    T.StructType(
        [T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("disguised", T.BooleanType())]
    )
)
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))


def find_identifiers(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``identifiers``: kind, start and end of every identifier, by kind as in ``KINDS``, then start.

    Positions count code points and ``end`` is exclusive.  ``disguised`` marks
    those that only the rewritten text shows; one that lies within a plain
    identifier of its kind is not listed again.  A null or empty text has none.
    An existing ``identifiers`` column is replaced.
    """

    def prepare():
        def work(batch: pa.RecordBatch) -> list:
            rows = []
            for _, texts in text_slices(batch.column(text_col)):
                signs = (pc.match_substring_regex(texts, pattern, ignore_case=True).to_pylist() for pattern in (_PLAIN_SIGNS, _signs()))
                for text, written, rewritten in zip(texts.to_pylist(), *signs):
                    plain = plain_identifiers(text) if written else []
                    spans = {(*span, False) for span in plain}
                    for kind, start, end in disguised_identifiers(text) if rewritten else ():
                        if not any(k == kind and a <= start and end <= b for k, a, b in plain):
                            spans.add((kind, start, end, True))
                    rows.append([{"kind": KINDS[k], "start": a, "end": b, "disguised": d} for k, a, b, d in sorted(spans)])
            return [pa.array(rows, _ARROW)]

        return work

    return add_columns(docs, text_col, T.StructType([T.StructField("identifiers", IDENTIFIERS)]), prepare)
