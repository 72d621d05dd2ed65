"""Replace PII in text with keyed pseudonyms that preserve format and length.

Each value is validated, encoded as a number, permuted by ``FeistelCipher``, and formatted with its
original punctuation. Equal values map to equal pseudonyms across documents regardless of
punctuation, and distinct values never collide. This is a single projection of built-in expressions:
no Python runs on the executors, there is no shuffle, and there is no mapping table to protect.

| kind | validation | preserved |
| --- | --- | --- |
| email | Latin-1 only | the top-level domain, and positions of capitals, accents and digits |
| iban | mod-97 checksum (pseudonym also passes) | the country code, and all letters |
| card | Luhn checksum (pseudonym also passes) | the first digit |
| phone | North American, or international with a plus | the digit after the plus |
| ssn | within the issued ranges | |
| ip | an IPv4 address | the length of each octet |
| ipv6 | a global IPv6 address | the first group, and positions of letters and digits |
| date | 1900 to 2099, as yyyy-MM-dd, dd.MM.yyyy or MM/dd/yyyy | |
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.feistel import FeistelCipher, let

FIRST_DAY = "1900-01-01"

# Encodes the 73,049 days from 1900 to 2099 as a two-digit mixed-radix number.
DAY_RADICES = 17, 4297

# Supported IBAN country codes, keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    23: "AE|IL",
    24: "CZ|ES|RO|SA|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    29: "BR|UA",
    31: "MT",
}

DATE_FORMATS = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "MM/dd/yyyy"}

# Inclusive bounds of each digit or letter range. Characters are permuted within their own range.
EMAIL_CHAR_RANGES = "09", "AZ", "az", "ÀÖ", "ØÞ", "ßö", "øÿ"
HEX_CHAR_RANGES = "09", "AF", "af"


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<int>")


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits in ``value`` with ``digits``, preserving all other characters."""
    return _interleave(F.split(value, r"\d"), digits)


def _interleave(separators: Column, values: Column) -> Column:
    return F.array_join(
        F.zip_with(separators, values, lambda sep, x: F.concat_ws("", sep, x)), ""
    )


def _permute_digits(cipher: FeistelCipher, digits: Column, tweak: str) -> Column:
    return let(
        digits, lambda x: cipher.permute(x, F.array_repeat(F.lit(10), F.size(x)), tweak)
    )


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


def _with_luhn_digit(digits: Column) -> Column:
    doubled = F.lit([sum(divmod(2 * digit, 10)) for digit in range(10)])
    terms = F.transform(
        F.reverse(digits), lambda x, i: F.when(i % 2 == 0, doubled[x]).otherwise(x)
    )
    return F.array_append(digits, F.pmod(-_array_sum(terms), F.lit(10)))


def _pseudonymise_card(value: Column, cipher: FeistelCipher) -> Column:
    def build_pseudonym(digits: Column) -> Column:
        account = _permute_digits(
            cipher, F.slice(digits, 2, F.size(digits) - 2), "card"
        )
        pseudonym = let(F.concat(F.slice(digits, 1, 1), account), _with_luhn_digit)
        is_valid = _with_luhn_digit(F.slice(digits, 1, F.size(digits) - 1)) == digits
        return F.when(is_valid, _replace_digits(value, pseudonym))

    return let(_extract_digits(value), build_pseudonym)


def _with_iban_check_digits(value: Column) -> Column:
    country = F.left(value, F.lit(2))
    account = F.substr(value, F.lit(5))
    chars = F.regexp_extract_all(
        F.concat(account, country, F.lit("00")), F.lit(r"\w"), 0
    )
    numbers = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
    remainder = F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, x: (acc * F.when(x < 10, 10).otherwise(100) + x) % 97,
    )
    return F.format_string("%s%02d%s", country, 98 - remainder, account)


def _pseudonymise_iban(value: Column, cipher: FeistelCipher) -> Column:
    account = F.substr(value, F.lit(5))
    permuted = _replace_digits(
        account, _permute_digits(cipher, _extract_digits(account), "iban")
    )
    pseudonym = let(
        F.concat(F.left(value, F.lit(4)), permuted), _with_iban_check_digits
    )
    return F.when(_with_iban_check_digits(value) == value, pseudonym)


def _pseudonymise_phone(value: Column, cipher: FeistelCipher) -> Column:
    def build_pseudonym(digits: Column) -> Column:
        prefix_len = (value.startswith("+") | (F.size(digits) > 10)).cast("int")
        number = _permute_digits(
            cipher, F.slice(digits, prefix_len + 1, F.size(digits)), "phone"
        )
        return _replace_digits(value, F.concat(F.slice(digits, 1, prefix_len), number))

    return let(_extract_digits(value), build_pseudonym)


def _pseudonymise_ssn(value: Column, cipher: FeistelCipher) -> Column:
    def format_ssn(ranks: Column) -> Column:
        area = ranks[0] + 1 + (ranks[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, ranks[1] + 1, ranks[2] + 1)

    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
    ranks = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(
        is_valid, let(cipher.permute(ranks, F.lit([898, 99, 9999]), "ssn"), format_ssn)
    )


def _permute_within_ranges(
    numbers: Column, spans: list[range], cipher: FeistelCipher, tweak: str
) -> Column:
    """Permute each number within its range in ``spans``. Numbers in no range are unchanged."""

    def find_range(number: Column) -> Column:
        cases = (
            F.when(number.between(span[0], span[-1]), F.lit([span[0], len(span)]))
            for span in spans
        )
        return F.coalesce(*cases, F.array(number, F.lit(1)))

    def permute(numbers: Column, ranges: Column) -> Column:
        ranks = F.zip_with(numbers, ranges, lambda number, span: number - span[0])
        ranks = cipher.permute(ranks, F.transform(ranges, lambda span: span[1]), tweak)
        return F.zip_with(ranks, ranges, lambda rank, span: rank + span[0])

    return let(
        numbers,
        lambda xs: let(F.transform(xs, find_range), lambda ranges: permute(xs, ranges)),
    )


def _pseudonymise_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    octets = F.split(value, r"\.").cast("array<int>")
    permuted = _permute_within_ranges(
        octets, [range(10), range(10, 100), range(100, 256)], cipher, "ip"
    )
    return F.when(
        F.array_max(octets) < 256, F.array_join(permuted.cast("array<string>"), ".")
    )


def _permute_characters(
    value: Column, char_ranges: Sequence[str], cipher: FeistelCipher, tweak: str
) -> Column:
    codes = F.transform(F.split(value, ""), lambda char: F.ascii(char))
    spans = [range(ord(first), ord(last) + 1) for first, last in char_ranges]
    permuted = _permute_within_ranges(codes, spans, cipher, tweak)
    return F.array_join(F.transform(permuted, lambda code: F.char(code)), "")


def _pseudonymise_ipv6(value: Column, cipher: FeistelCipher) -> Column:
    permuted = _permute_characters(
        F.substr(value, F.lit(5)), HEX_CHAR_RANGES, cipher, "ipv6"
    )
    is_valid = ~value.contains("::") | (F.regexp_count(value, F.lit("[^:]+")) < 8)
    return F.when(is_valid, F.concat(F.left(value, F.lit(4)), permuted))


def _pseudonymise_email(value: Column, cipher: FeistelCipher) -> Column:
    tld = F.substring_index(value, ".", -1)
    prefix = F.left(value, F.length(value) - F.length(tld))
    return F.concat(
        _permute_characters(prefix, EMAIL_CHAR_RANGES, cipher, "email"), tld
    )


def _pseudonymise_date(value: Column, cipher: FeistelCipher) -> Column:
    def apply_matching_format(convert: Callable[[str], Column]) -> Column:
        cases = (
            F.when(value.contains(sep), convert(fmt))
            for sep, fmt in DATE_FORMATS.items()
        )
        return F.coalesce(*cases)

    def format_date(digits: Column) -> Column:
        date = F.date_add(epoch, digits[0] * low_radix + digits[1])
        return apply_matching_format(lambda fmt: F.date_format(date, fmt))

    def build_pseudonym(day_offset: Column) -> Column:
        digits = F.array(F.floor(day_offset / low_radix), day_offset % low_radix)
        pseudonym = let(
            cipher.permute(digits, F.lit(list(DAY_RADICES)), "date"), format_date
        )
        return F.when(day_offset.isNotNull(), pseudonym)

    epoch = F.lit(FIRST_DAY).cast("date")
    low_radix = DAY_RADICES[1]
    return let(
        F.datediff(apply_matching_format(lambda fmt: F.try_to_date(value, fmt)), epoch),
        build_pseudonym,
    )


class PiiType(NamedTuple):
    """A PII category. ``pseudonym`` returns null for pattern matches that fail validation."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


_YEAR_PATTERN = r"(?:19|20)\d\d"
_IBAN_PATTERNS = [
    rf"(?:{codes})\d\d(?: ?[A-Z\d]){{{size - 4}}}"
    for size, codes in IBAN_COUNTRIES.items()
]
_IPV4_OCTET_PATTERN = r"(?:0|[1-9]\d{0,2})"
_IPV6_GROUP_PATTERN = r"(?::\p{XDigit}{1,4})"
_EMAIL_CHARS = "".join("-".join(char_range) for char_range in EMAIL_CHAR_RANGES)
_LOCAL_PART_CHAR = f"[{_EMAIL_CHARS}_.%+-]"

EMAIL = PiiType(
    "email",
    rf"{_LOCAL_PART_CHAR}{{1,64}}+@(?:[{_EMAIL_CHARS}-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}",
    _pseudonymise_email,
)
NUMERIC_PII_TYPES = [
    PiiType(
        "iban", rf"(?=[A-Z]{{2}}\d)(?:{'|'.join(_IBAN_PATTERNS)})", _pseudonymise_iban
    ),
    PiiType(
        "card",
        r"[2-9](?:\d{12,18}|\d{3}(?:[ -]\d{4}){3}|\d{3}[ -]\d{6}[ -]\d{4,5})",
        _pseudonymise_card,
    ),
    PiiType(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){7,14}",
        _pseudonymise_phone,
    ),
    PiiType("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    PiiType(
        "ip",
        rf"{_IPV4_OCTET_PATTERN}(?:\.{_IPV4_OCTET_PATTERN}){{3}}",
        _pseudonymise_ipv4,
    ),
    PiiType(
        "ipv6",
        rf"[23]\p{{XDigit}}{{3}}(?:{_IPV6_GROUP_PATTERN}{{7}}|{_IPV6_GROUP_PATTERN}{{1,5}}:{_IPV6_GROUP_PATTERN}{{1,5}})",
        _pseudonymise_ipv6,
    ),
    PiiType(
        "date",
        rf"{_YEAR_PATTERN}-\d\d-\d\d|\d\d\.\d\d\.{_YEAR_PATTERN}|\d\d/\d\d/{_YEAR_PATTERN}",
        _pseudonymise_date,
    ),
]

# Numeric matches must not be part of a word or a longer dotted number; a time may follow a date.
_NUMERIC_PII_PATTERN = "|".join(pii_type.pattern for pii_type in NUMERIC_PII_TYPES)
CANDIDATE_PATTERN = (
    rf"(?<!\w)(?:(?<!{_LOCAL_PART_CHAR}){EMAIL.pattern}"
    rf"|(?=[A-Z\d+(])(?<!\d\.)(?:{_NUMERIC_PII_PATTERN})(?:(?!\w|\.\d)|(?=T\d\d:)))"
)


def _classify_candidate(value: Column, cipher: FeistelCipher) -> Column:
    def match_type(pii_type: PiiType) -> Column:
        finding = F.struct(
            F.lit(pii_type.name).alias("kind"),
            pii_type.pseudonym(value, cipher).alias("new"),
        )
        return F.when(value.rlike(f"^(?:{pii_type.pattern})$"), finding)

    return F.coalesce(*map(match_type, [EMAIL, *NUMERIC_PII_TYPES]))


def _rewrite_text(text: Column, cipher: FeistelCipher) -> Column:
    """Return a struct of the new ``text`` and replaced ``spans``, or null if nothing matches."""

    def build_result(values: Column, separators: Column, findings: Column) -> Column:
        replacements = F.zip_with(
            findings, values, lambda finding, old: F.coalesce(finding["new"], old)
        )
        segment_lengths = F.transform(
            values, lambda value, i: F.length(separators[i]) + F.length(value)
        )
        spans = F.array_compact(
            F.zip_with(findings, _prefix_sums(segment_lengths), _build_span)
        )
        return F.struct(
            _interleave(separators, replacements).alias("text"), spans.alias("spans")
        )

    def replace_candidates(values: Column) -> Column:
        findings = F.transform(values, lambda value: _classify_candidate(value, cipher))
        parsed = F.struct(
            F.split(text, CANDIDATE_PATTERN).alias("gaps"), findings.alias("findings")
        )
        rewritten = let(
            parsed, lambda x: build_result(values, x["gaps"], x["findings"])
        )
        return F.when(F.size(values) > 0, rewritten)

    candidates = F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0)
    # Most texts contain no digit or at sign, so a much cheaper pre-check skips the full regex.
    return F.when(text.rlike("[0-9@]"), let(candidates, replace_candidates))


def _prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums by stride doubling, avoiding an array copy per element."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            acc, lambda x, i: x + F.coalesce(F.get(acc, i - stride), F.lit(0))
        )

    powers = F.sequence(F.lit(0), F.log2(F.size(numbers)).cast("int"))
    return F.aggregate(powers, numbers, scan_step)


def _build_span(finding: Column, end: Column) -> Column:
    length = F.length(finding["new"])
    span = (
        finding["kind"].alias("kind"),
        (end - length).alias("start"),
        length.alias("length"),
    )
    return F.when(length > 0, F.struct(*span))


def pseudonymise(docs: DataFrame, key: str, spans: str | None = None) -> DataFrame:
    """Replace PII in the ``text`` column with pseudonyms, retaining duplicate rows.

    Null text and all other columns are unchanged. If ``spans`` is set, that column is added or
    overwritten with the ``kind``, ``start`` (zero-based, in code points) and ``length`` of each
    pseudonym. The key appears in the query plan, so treat plans and event logs as secrets too.
    """
    return _apply_cipher(docs, FeistelCipher(key), spans)


def restore(docs: DataFrame, key: str) -> DataFrame:
    """Reverse ``pseudonymise`` using the same key."""
    return _apply_cipher(docs, FeistelCipher(key, backwards=True), None)


def _apply_cipher(
    docs: DataFrame, cipher: FeistelCipher, spans: str | None
) -> DataFrame:
    if not cipher.key:
        raise ValueError("pseudonyms need a key")
    rewritten = _rewrite_text(F.col("text"), cipher)
    updates = {"text": F.coalesce(F.col("new.text"), F.col("old.text"))}
    if spans:
        updates[spans] = F.coalesce(F.col("new.spans"), F.array())
    columns = {name: F.col("old")[name] for name in docs.columns} | updates
    combined_df = docs.select(F.struct("*").alias("old"), rewritten.alias("new"))
    return combined_df.select(*(column.alias(name) for name, column in columns.items()))
