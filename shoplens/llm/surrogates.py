"""Replace personal data in texts by keyed surrogates of the same type and format.

Every kind of entity is a numbered domain (all e-mail addresses of one shape,
all card numbers of one length, all women's names of one script), and its
surrogate is another member of that domain, chosen by a keyed permutation
without fixed points. So equal entities always get equal surrogates, in every
text and on every executor, different entities never get the same one, and
nothing is replaced by itself; no table of replacements is kept or shared.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
import secrets
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Given names: women's and men's in Latin script, then in Cyrillic. Names that are common words are left out.
GIVEN_NAMES = [
    "Alice Amanda Amy Andrea Angela Anna Anne Barbara Beatriz Camille Carmen Caroline Catherine Charlotte Chloé Christine Claire Cristina Deborah Diana Elena Elizabeth Emily Emma Eva Hannah Heike Helen Ingrid Isabel Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret Maria María Marie Mary Michelle Monika Nicole Nina Olivia Patricia Petra Rachel Sabine Sandra Sarah Sophie Susan Ursula Véronique".split(),
    "Adam Alexander Andreas Andrew Antoine Anthony Antonio Brian Carlos Charles Christopher Daniel David Diego Dieter Edward Eric Fernando François George Hans Henry Jack James Javier Jean Jonathan José John Joseph Juan Jürgen Kevin Klaus Lucas Luis Manuel Martin Matthew Michael Miguel Nicolas Oliver Pablo Paul Pedro Peter Philippe Pierre Richard Robert Ronald Stefan Steven Thomas Timothy Tobias William Wolfgang".split(),
    "Анастасия Анна Вера Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Олег Павел Сергей Юрий".split(),
]
#: Forms of address that a name follows, and offices that follow them in place of a name.
TITLES = ["Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora", "Господин", "Госпожа"]
OFFICES = ["President", "Vice", "Chairman", "Chair", "Speaker", "Secretary", "Minister", "Chancellor", "Mayor", "Justice", "Präsident", "Bundeskanzler", "Minister", "Président", "Ministre", "Presidente", "Ministro", "Президент", "Министр"]
#: Letters that stand in for one another in a surname or in free text.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ"]
HEX_ALPHABETS = ["0123456789", "abcdef", "ABCDEF"]

#: Country calling codes of one and two digits; all others have three.
CALLING_CODE = regex.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
_SURNAME = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}+(?:\p{Lu}\p{Ll}+)?(?:-\p{Lu}\p{Ll}+)?"
_PARTICLES = "(?:(?:van|von|de|der|den|del|di|du|la|le) ){0,3}"
#: An entity kind for each group. What a kind's method finds to be something else is left alone.
_FORMS = (
    r"(?P<email>[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})"
    r"|(?P<secret>(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk_live_[A-Za-z0-9]{16,})(?![A-Za-z0-9]))"
    r"|(?P<assigned>(?i:(?:password|passwd|pwd|secret|token|api[_-]?key|[a-z_]*secret[a-z_]*key)[\"']? ?[=:] ?[\"']?)\K[A-Za-z0-9+/_-]{8,})"
    r"|(?P<iban>(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w))"
    r"|(?P<ipv6>(?<![\w:.])(?=[0-9A-Fa-f:]*::|(?:[0-9A-Fa-f]{1,4}:){7})[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){1,7}(?![\w:]))"
    r"|(?P<ip>(?<![\w.])(?<!(?i:version|release|build|firmware) )(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d))"
    r"|(?P<card>(?<![\w.,-])[2-6](?:\d{12,18}|\d{3}(?:(?: \d{4}){2} \d{1,7}|(?:-\d{4}){2}-\d{1,7})|\d{3}[ -]\d{6}[ -]\d{5})(?!\w))"
    r"|(?P<ssn>(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-]))"
    # International numbers; then French, other national, Spanish and American ones.
    r"|(?P<phone>(?<![\w+])\+(?:1(?:[ .()/-]{0,2}\d){10}|3[34](?:[ .()/-]{0,2}\d){9}|(?!1|3[34])\d(?:[ .()/-]{0,2}\d){8,13})(?!\d)"
    r"|(?<![\w.,+-])(?:0[1-9](?:[ .-]?\d\d){4}|\(?0[1-9]\d{1,3}(?:\) ?|[ /-])\d{3,8}(?:[ -]\d{2,5})?|[6-9]\d\d(?: \d\d){3}|(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?![\w]|[.,-]\d))"
)
#: Every entity but a name lies in a line with one of these characters.
_HINT = re.compile(r"[0-9@=:]")


class Surrogates:
    """Surrogates under one secret key; ``given_names`` has a list for each gender and script."""

    def __init__(self, key: str, given_names: list[list[str]] = GIVEN_NAMES) -> None:
        self.key = key.encode()
        self.given = {name: (number, place) for number, names in enumerate(given_names) for place, name in enumerate(names)}
        self.given_names = given_names
        self.name_hints = [*TITLES, *self.given]
        given = "(?:" + "|".join(map(regex.escape, self.given)) + ")"
        titled = rf"(?:{'|'.join(TITLES)})\.?[ ]\K(?!(?:{'|'.join(OFFICES)})(?!\w))(?:\p{{Lu}}\p{{Ll}}+[ ])?{_PARTICLES}{_SURNAME}"
        pattern = rf"{_FORMS}|(?P<name>(?<!\w)(?:{titled}|{given}[ ]{_PARTICLES}{_SURNAME}))"
        self.pattern = regex.compile(pattern)
        self.pattern_or_word = regex.compile(rf"{pattern}|(?P<surname>(?<!\w){_SURNAME}(?!\w))")

    def _round(self, tweak: str, turn: int, value: int, bits: int) -> int:
        size = (bits + 7) // 8
        code = f"{tweak}/{turn}/{value}".encode()
        return int.from_bytes(hashlib.shake_128(self.key + b"/" + code).digest(size), "big") & ((1 << bits) - 1)

    def _permuted(self, value: int, size: int, tweak: str, back: bool) -> int:
        """A keyed permutation of 0 .. size - 1 (a Feistel network, walked until it is in range)."""
        half = max(1, (size - 1).bit_length() + 1 >> 1)
        low = (1 << half) - 1
        while True:
            left, right = value >> half, value & low
            for turn in reversed(range(8)) if back else range(8):
                if back:
                    left, right = right ^ self._round(tweak, turn, left, half), left
                else:
                    left, right = right, left ^ self._round(tweak, turn, right, half)
            value = left << half | right
            if value < size:
                return value

    def other(self, value: int, size: int, tweak: str) -> int:
        """Another member of 0 .. size - 1; no two values share one, and none keeps its own."""
        if size < 2:
            return value
        return self._permuted((self._permuted(value, size, tweak, False) + 1) % size, size, tweak, True)

    def same_shape(self, text: str, tweak: str, alphabets: list[str] = ALPHABETS) -> str:
        """A text with letters and digits of the same classes in the same places."""
        classes = [next((a for a in alphabets if c in a), c) for c in text]
        value, size = 0, 1
        for char, members in zip(text, classes, strict=True):
            value, size = value * len(members) + members.index(char), size * len(members)
        value = self.other(value, size, tweak + "".join(a[0] for a in classes))
        out = []
        for members in reversed(classes):
            value, place = divmod(value, len(members))
            out.append(members[place])
        return "".join(reversed(out))

    def email(self, text: str) -> str:
        # Addresses differ by more than case only in their shape, so case is put back afterwards.
        name, _, last = text.rpartition(".")
        made = self.same_shape(name.lower(), "email")
        return "".join(m.upper() if c.isupper() else m for c, m in zip(name, made, strict=True)) + "." + last

    def ip(self, text: str) -> str:
        return str(ipaddress.IPv4Address(self.other(int(ipaddress.IPv4Address(".".join(str(int(x)) for x in text.split(".")))), 1 << 32, "ip")))

    def ipv6(self, text: str) -> str:
        """Keeps the first group, which tells the kind of address."""
        try:
            value = int(ipaddress.IPv6Address(text))
        except ValueError:
            return text
        if not any(map(str.isdigit, text)):
            return text
        kind, rest = divmod(value, 1 << 112)
        made = str(ipaddress.IPv6Address(kind << 112 | self.other(rest, 1 << 112, f"ipv6{kind}")))
        return made.upper() if text.isupper() else made

    def iban(self, text: str) -> str:
        """Keeps country, form and spacing; the check digits are right again. Words after the number stay."""
        for end in range(len(text), 14, -1):
            plain = text[:end].replace(" ", "")
            if text[end - 1] != " " and _iban_rest(plain[4:] + plain[:4]) == 1:
                account = self.same_shape(plain[4:], "iban" + plain[:2])
                made = iter(f"{plain[:2]}{98 - _iban_rest(account + plain[:2] + '00'):02}{account}")
                return "".join(c if c == " " else next(made) for c in text[:end]) + text[end:]
        return text

    def card(self, text: str) -> str:
        """Keeps separators and length; the check digit is right again. Numbers with a wrong one are no cards."""
        digits = "".join(c for c in text if c.isdigit())
        if int(digits[-1]) != _check_digit(digits[:-1]):
            return text
        # The first digit, which tells the kind of card, stays.
        made = digits[0] + self.same_shape(digits[1:-1], "card" + digits[0])
        return _refilled(text, f"{made}{_check_digit(made)}")

    def ssn(self, text: str) -> str:
        """Another valid number: no part is all zeros, and the first is neither 666 nor above 899."""
        area, group, serial = map(int, text.split("-"))
        value = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
        value, serial = divmod(self.other(value, 898 * 99 * 9999, "ssn"), 9999)
        area, group = divmod(value, 99)
        return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"

    def phone(self, text: str) -> str:
        """Keeps the country code or leading 0, the digit after it, and the punctuation.

        A number gets the same surrogate with its country code as with a leading 0.
        """
        code = CALLING_CODE.match(text)
        begin = code.end() if code else text.find("0") + 1 if text.lstrip("(")[0] == "0" else 0
        digits = "".join(c for c in text[begin:] if c.isdigit())
        if not code and begin and not 8 <= len(digits) <= 11:
            return text
        return text[:begin] + _refilled(text[begin:], digits[0] + self.same_shape(digits[1:], "phone" + digits[0]))

    def secret(self, text: str) -> str:
        prefix = regex.match(r"AKIA|ASIA|gh[pousr]_|sk_live_|", text)[0]
        return prefix + self.assigned(text[len(prefix) :])

    def assigned(self, text: str) -> str:
        return self.same_shape(text, "secret", HEX_ALPHABETS if regex.fullmatch("[0-9a-f]+|[0-9A-F]+", text) else ALPHABETS)

    def name(self, text: str) -> str:
        """Another given name of the same list, and another surname; particles such as "von" stay."""
        *words, surname = text.split(" ")
        return " ".join([*(word if word.islower() else self.given_name(word) for word in words), self.surname(surname)])

    def given_name(self, text: str) -> str:
        if text in self.given:
            number, place = self.given[text]
            names = self.given_names[number]
            return names[self.other(place, len(names), f"given{number}")]
        made = self.same_shape(text, "given")
        while made in self.given:
            made = self.same_shape(made, "given")
        return made

    def surname(self, text: str) -> str:
        return self.same_shape(text, "surname")

    def replace(self, text: str) -> tuple[str, int]:
        """The text with its entities replaced, and their number.

        Surnames found with a title or given name are also replaced where they
        stand alone in the same text.
        """
        surnames: set[str] = set()
        count = 0

        def one(match: regex.Match) -> str:
            nonlocal count
            if match.lastgroup == "name":
                surnames.add(match[0].rpartition(" ")[2])
            elif match.lastgroup == "surname" and match[0] not in surnames:
                return match[0]
            made = getattr(self, match.lastgroup)(match[0])
            count += made != match[0]
            return made

        if any(map(text.__contains__, self.name_hints)):
            made = self.pattern.sub(one, text)
        elif _HINT.search(text):
            made = "\n".join(self.pattern.sub(one, line) if _HINT.search(line) else line for line in text.split("\n"))
        else:
            return text, 0
        if surnames:
            # Start again with the surnames known, so that surrogates themselves are never replaced.
            count = 0
            made = self.pattern_or_word.sub(one, text)
        return made, count


def _check_digit(digits: str) -> int:
    """Luhn check digit of a card number without its last digit."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _iban_rest(text: str) -> int:
    """Remainder by 97 of an account number's digits, letters counting from 10."""
    return int("".join(str(int(c, 36)) for c in text)) % 97


def _refilled(text: str, digits: str) -> str:
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in text)


def session_key(spark: SparkSession) -> str:
    """The key in the setting ``spark.shoplens.surrogateSecret``; where there is none, a new random one.

    Set it to get the same surrogates in several runs, and keep it from readers of the texts.
    """
    return spark.conf.get("spark.shoplens.surrogateSecret", None) or secrets.token_hex(32)


@lru_cache(maxsize=4)
def _surrogates(key: str, given_names: tuple[tuple[str, ...], ...]) -> Surrogates:
    return Surrogates(key, list(map(list, given_names)))


def replace_personal_data(docs: DataFrame, key: str, count_as: str | None = "n_entities", given_names: list[list[str]] = GIVEN_NAMES) -> DataFrame:
    """All rows and columns, with the personal data in ``text`` replaced, and the number of replacements.

    Covers e-mail, IPv4 and IPv6 addresses, phone, card, bank account and US
    social security numbers, passwords and access keys, and names of people
    after a title or a given name of ``given_names`` (a list for each gender
    and script). A null text stays null and has no entities; an empty table
    gives an empty one; equal texts give equal texts. The number stands in the
    column ``count_as``, in place of a column of ``docs`` with that name; with
    None there is no such column. Whoever holds ``key`` can undo the replacement.
    """
    names = tuple(map(tuple, given_names))

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: Callable = _surrogates(key, names).replace
        for batch in batches:
            found = [(None, 0) if t is None else made(t) for t in batch.column("text").to_pylist()]
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns["text"] = pa.array([t for t, _ in found], pa.string())
            if count_as:
                columns[count_as] = pa.array([n for _, n in found], pa.int32())
            yield pa.RecordBatch.from_pydict(columns)

    given = docs.withColumn("text", F.col("text").cast("string"))
    if count_as:
        given = given.drop(count_as).withColumn(count_as, F.lit(None).cast("int"))
    return given.mapInArrow(replaced, given.schema)
