"""Keyed, format-preserving pseudonymization of PII.

Each value that passes validation for its PII type is encoded as a mixed-radix symbol array and
permuted by a Feistel network whose round function is keyed SHA-512. The pseudonym is itself a valid
card number, date or address of the same length. Equal values map to the same pseudonym in every
document regardless of separators, distinct values never collide, and the mapping is reversible
with the key. No lookup table or shuffle is needed.

The key appears in Spark query plans, so protect any logged plans as you would the key itself.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.llm.documents import let, text_or_empty
from tabmill.operators.projection import select_with_pushdown_barrier

ROUNDS = 10

# The 73,049 days of the years 1900 to 2099 factor into two radices.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = (17, 4297)

# Every date format fits over 20% of days, so the probability of needing more steps is below 1e-21.
MAX_CYCLE_WALK_STEPS = 200

# Country codes in the IBAN registry (ISO 13616), keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


@dataclass(frozen=True)
class FeistelCipher:
    """A keyed permutation of symbol arrays. The Feistel halves are the even and odd positions."""

    key: str
    is_inverse: bool = False

    def permute(self, symbols: Column, radices: Column, tweak: Column) -> Column:
        """Permute up to 64 symbols, each below its radix. The tweak selects the permutation."""
        sign = -1 if self.is_inverse else 1

        def apply_round(bases: Column, state: Column, round_idx: Column) -> Column:
            def shift_symbol(digits: Column, symbol: Column, pos: Column) -> Column:
                width = F.least(F.lit(15), F.floor(256 / (F.size(state) + 1)))
                hex_offset = F.substr(digits, F.floor(pos / 2) * width + 1, width)
                shifted = F.pmod(
                    symbol + sign * F.conv(hex_offset, 16, 10).cast("bigint"),
                    bases[pos],
                )
                return F.when((pos + round_idx) % 2 == 0, shifted).otherwise(symbol)

            fixed_half = F.filter(state, lambda _, pos: (pos + round_idx) % 2 == 1)
            fields = (round_idx, bases, fixed_half, tweak)
            message = F.concat_ws(
                "|", F.lit(self.key), *(field.cast("string") for field in fields)
            )
            return let(
                F.sha2(message, 512),
                lambda digits: F.transform(
                    state, lambda symbol, i: shift_symbol(digits, symbol, i)
                ),
            )

        def run_rounds(bases: Column) -> Column:
            rounds = F.lit(list(range(ROUNDS))[::sign])
            initial = symbols.cast("array<bigint>")
            return F.aggregate(
                rounds, initial, lambda state, i: apply_round(bases, state, i)
            )

        return let(radices, run_rounds)

    def permute_text(self, text: Column, tweak: Column) -> Column:
        """Permute ASCII digits and letters case-insensitively, preserving class and case."""
        codes = F.transform(
            F.regexp_extract_all(text, F.lit("."), 0), lambda char: F.ascii(char)
        )

        def ascii_offset(code: Column) -> Column:
            letter_offset = F.when(code >= ord("a"), ord("a")).when(
                code >= ord("A"), ord("A")
            )
            return letter_offset.otherwise(ord("0"))

        def permute_codes(original: Column) -> Column:
            symbols = F.transform(original, lambda code: code - ascii_offset(code))
            radices = F.transform(
                original, lambda code: F.when(code >= ord("A"), 26).otherwise(10)
            )
            permuted = self.permute(symbols, radices, tweak)
            return F.array_join(
                F.zip_with(
                    original, permuted, lambda a, b: F.char(ascii_offset(a) + b)
                ),
                "",
            )

        return let(codes, permute_codes)


def _interleave(separators: Column, parts: Column) -> Column:
    return F.array_join(
        F.zip_with(separators, parts, lambda a, b: F.concat_ws("", a, b)), ""
    )


def _strip_separators(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9A-Za-z]", "")


def _restore_separators(value: Column, stripped: Column) -> Column:
    return _interleave(F.split(value, "[0-9A-Za-z]", -1), F.split(stripped, ""))


def _with_luhn_digit(digits: Column) -> Column:
    def apply_weight(digit: Column, pos: Column) -> Column:
        product = digit.cast("int") * (2 - pos % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    weighted = F.transform(F.split(F.reverse(digits), ""), apply_weight)
    total = F.aggregate(weighted, F.lit(0), lambda acc, x: acc + x)
    return F.concat(digits, F.pmod(-total, F.lit(10)).cast("string"))


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a card number, keeping its 2-digit network prefix and recomputing the Luhn digit."""
    digits = _strip_separators(value)
    network = F.left(digits, F.lit(2))
    account = F.substr(digits, F.lit(3), F.length(digits) - 3)
    permuted = F.concat(
        network, cipher.permute_text(account, F.concat(F.lit("card"), network))
    )
    is_valid = _with_luhn_digit(F.concat(network, account)) == digits
    return F.when(is_valid, _restore_separators(value, let(permuted, _with_luhn_digit)))


def _build_iban(country: Column, account: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_mod97
    )
    return F.format_string("%s%02d%s", country, 98 - remainder, account)


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IBAN, keeping its country code and recomputing the check digits."""
    country = F.left(value, F.lit(2))
    account = F.substr(_strip_separators(value), F.lit(5))
    permuted = cipher.permute_text(account, F.concat(F.lit("iban"), country))
    is_valid = _build_iban(country, account) == _strip_separators(value)
    return F.when(
        is_valid,
        _restore_separators(value, let(permuted, partial(_build_iban, country))),
    )


def _extract_numbers(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d+"), 0).cast("array<int>")


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Permute within the set of valid SSNs: no all-zero field, and no area of 666 or above 899."""
    area, group, serial = (_extract_numbers(value)[i] for i in range(3))

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + F.when(permuted[0] < 665, 1).otherwise(2)
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    ranks = F.array(area - F.when(area < 666, 1).otherwise(2), group - 1, serial - 1)
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(
        is_valid,
        let(cipher.permute(ranks, F.lit([898, 99, 9999]), F.lit("ssn")), format_ssn),
    )


def _pseudonymize_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    octets = _extract_numbers(value)

    def select_by_length(*choices: int) -> Column:
        return F.transform(
            octets, lambda n: F.lit(list(choices))[F.length(n.cast("string")) - 1]
        )

    def format_ip(numbers: Column) -> Column:
        return F.array_join(numbers.cast("array<string>"), ".")

    ranks = F.zip_with(
        octets, select_by_length(0, 10, 100), lambda octet, offset: octet - offset
    )
    permuted = cipher.permute(ranks, select_by_length(10, 90, 156), F.lit("ipv4"))
    new_octets = F.zip_with(
        permuted, select_by_length(0, 10, 100), lambda rank, offset: rank + offset
    )
    return F.when(
        (F.array_max(octets) < 256) & (format_ip(octets) == value),
        format_ip(new_octets),
    )


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the last seven digits. Prefix formats vary, so the prefix is kept but not hashed."""
    digits = _strip_separators(value)
    subscriber = cipher.permute_text(F.right(digits, F.lit(7)), F.lit("phone"))
    new_digits = F.concat(F.left(digits, F.length(digits) - 7), subscriber)
    return F.when(
        F.length(digits).between(9, 15), _restore_separators(value, new_digits)
    )


def _pseudonymize_date(
    order: str, value: Column, cipher: FeistelCipher, least_day: int = 1
) -> Column:
    """Permute a date within 1900-2099. ``order`` is the field order in the text, such as "ymd".

    Uses cycle walking to preserve the format: a result is permuted again if it needs more digits
    than the input has, or if its day of month is below ``least_day``. The same date may therefore
    get a different pseudonym in a restricted format than in a full one.
    """
    fields = {part: F.split(value, r"\D")[order.index(part)] for part in "ymd"}
    parsed_date, (high, low) = (
        F.concat_ws("-", *fields.values()).try_cast("date"),
        DAY_RADICES,
    )

    def to_rank(day: Column) -> Column:
        return F.datediff(day, F.lit(FIRST_DAY))

    def cycle_walk(limits: Column) -> Column:
        def step(current: Column, step_idx: Column) -> Column:
            ranks = F.array(F.floor(to_rank(current) / low), to_rank(current) % low)
            permuted = cipher.permute(ranks, F.lit([high, low]), F.lit("date"))
            new_rank = let(permuted, lambda digits: digits[0] * low + digits[1]).cast(
                "int"
            )
            fits_format = (F.month(current) <= limits[0]) & F.day(current).between(
                least_day, limits[1]
            )
            new_date = F.date_add(F.lit(FIRST_DAY), new_rank)
            return F.when((step_idx > 0) & fits_format, current).otherwise(new_date)

        return F.aggregate(
            F.sequence(F.lit(0), F.lit(MAX_CYCLE_WALK_STEPS)), parsed_date, step
        )

    def format_date(new_date: Column) -> Column:
        iso_parts = F.split(new_date.cast("string"), "-")
        parts = (
            F.right(iso_parts["ymd".index(part)], F.length(fields[part]))
            for part in order
        )
        return _restore_separators(value, F.concat(*parts))

    limits = F.array(
        *(F.when(F.length(fields[part]) == 1, 9).otherwise(99) for part in "md")
    )
    return F.when(
        to_rank(parsed_date).between(0, high * low - 1),
        let(let(limits, cycle_walk), format_date),
    )


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the letters and digits of an email address's local part."""
    local_part = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)
    permuted = cipher.permute_text(
        _strip_separators(local_part), F.concat(F.lit("@"), F.lower(domain))
    )
    return F.concat_ws("@", _restore_separators(local_part, permuted), domain)


@dataclass(frozen=True)
class PiiFormat:
    """A PII format. ``replace`` maps a ``pattern`` match to its pseudonym, or null if invalid."""

    kind: str
    pattern: str
    replace: Callable[[Column, FeistelCipher], Column]


_IBANS = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)

# Avoid matching a preceding year as the first group of a card number.
_GROUPED_CARD = r"(?!19|20)[1-9]\d{3}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"

FORMATS = (
    PiiFormat(
        "email",
        r"[A-Za-z0-9][\w.+-]{0,63}+@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    PiiFormat("iban", rf"(?=[A-Z]{{2}}\d)(?:{_IBANS})", _pseudonymize_iban),
    PiiFormat("card", rf"[1-9]\d{{12,18}}|{_GROUPED_CARD}", _pseudonymize_card),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiFormat("ipv4", r"(?:\d{1,3}\.){3}\d{1,3}", _pseudonymize_ip_address),
    PiiFormat(
        "date", r"\d{4}[-/]\d\d[-/]\d\d(?=T\d|\b)", partial(_pseudonymize_date, "ymd")
    ),
    PiiFormat("date", r"\d\d?\.\d\d?\.\d{4}", partial(_pseudonymize_date, "dmy")),
    # Slash-separated dates are parsed month-first unless the first number exceeds 12.
    PiiFormat(
        "date",
        r"(?:1[3-9]|[23]\d)/\d\d?/\d{4}",
        partial(_pseudonymize_date, "dmy", least_day=13),
    ),
    PiiFormat("date", r"\d\d?/\d\d?/\d{4}", partial(_pseudonymize_date, "mdy")),
    PiiFormat(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ -]?\d){8,14}",
        _pseudonymize_phone,
    ),
)


def _build_finding(
    value: Column, cipher: FeistelCipher, formats: Sequence[PiiFormat]
) -> Column:
    def match_format(format_: PiiFormat) -> Column:
        kind = F.lit(format_.kind)
        pseudonym = format_.replace(value, cipher)
        finding = F.struct(kind.alias("kind"), pseudonym.alias("pseudonym"))
        return F.when(value.rlike(f"^(?:{format_.pattern})$"), finding)

    return F.coalesce(*map(match_format, formats))


def _replace_values(
    docs: DataFrame, cipher: FeistelCipher, formats: Sequence[PiiFormat]
) -> DataFrame:
    if not cipher.key:
        raise ValueError("pseudonyms need a key")
    # Don't match inside a longer word or dotted number, but allow a time suffix after a date.
    alternatives = "|".join(format_.pattern for format_ in formats)
    pattern = rf"(?<!\w)(?<!\d\.)(?:{alternatives})(?:(?=T\d\d:)|(?!\w|\.\d))"
    values = F.regexp_extract_all(text_or_empty(), F.lit(pattern), 0)
    matches_df = select_with_pushdown_barrier(
        docs, "doc_id", text_or_empty().alias("text"), values.alias("values")
    )
    findings = F.transform(
        "values", lambda value: _build_finding(value, cipher, formats)
    )
    findings_df = select_with_pushdown_barrier(
        matches_df, *matches_df.columns, findings.alias("findings")
    )

    replacements = F.zip_with(
        "findings",
        "values",
        lambda finding, value: F.coalesce(finding["pseudonym"], value),
    )
    valid_findings = F.filter(
        "findings", lambda finding: finding["pseudonym"].isNotNull()
    )
    text = F.when(
        F.size(valid_findings) > 0,
        _interleave(F.split("text", pattern, -1), replacements),
    )
    return findings_df.select(
        "doc_id",
        F.coalesce(text, "text").alias("text"),
        valid_findings.alias("findings"),
    )


def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Return ``doc_id``, the pseudonymized ``text`` and ``findings`` for each input row.

    Findings are structs of ``kind`` and ``pseudonym``, in order of appearance. Matches that fail
    validation, such as a wrong check digit or 30 February, are left unchanged, as is any value they
    overlap. Rows are processed independently.
    """
    return _replace_values(docs, FeistelCipher(key), formats)


def restore(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Reverse `pseudonymize` with the same key, returning ``doc_id`` and the original ``text``."""
    return _replace_values(docs, FeistelCipher(key, is_inverse=True), formats).drop(
        "findings"
    )
