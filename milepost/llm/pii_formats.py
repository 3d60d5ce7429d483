"""PII formats: the regex, validation and format-preserving permutation for each kind of personal data."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.llm.columns import let, extract_matches, replace_matches
from milepost.llm.feistel import FeistelCipher


@dataclass(frozen=True)
class PiiFormat:
    """``pseudonym`` maps a match of ``pattern`` to another valid value, or to null if the match fails validation."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


_DIGIT, _ALPHANUMERIC = "[0-9]", "[0-9A-Za-z]"
_MONTHS = "January February March April May June July August September October November December".split()
_MONTH = f"(?:{'|'.join(_MONTHS)})"
_YEAR = r"(?:19|20)\d\d"
# The years 1900 to 2099 span 17 x 4297 days, so a day offset maps exactly to two mixed-radix digits.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
# Exclude numbers starting with 1 or 20: years and timestamps start that way, and one in ten passes the Luhn check.
_CARD_NETWORK_PREFIX = "(?!20)[2-9]"
# Width in characters of a four-digit group plus separator, and of a card number written as four such groups.
_GROUP_WIDTH, _CARD_WIDTH = 5, 19

# Country codes from the public IBAN registry, keyed by IBAN length.
_IBAN_COUNTRIES = {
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


def _extract_digits(value: Column) -> Column:
    return extract_matches(value, _DIGIT).cast("array<int>")


def _transform_suffix(
    digits: Column, prefix_length: Column | int, transform: Callable[[Column], Column]
) -> Column:
    return F.concat(
        F.slice(digits, 1, prefix_length),
        transform(F.slice(digits, prefix_length + 1, F.size(digits))),
    )


def _permute_characters(value: Column, cipher: FeistelCipher, tweak: Column) -> Column:
    """Permute alphanumerics, preserving character class and case. Inputs that differ only in case give outputs that
    differ only in case."""

    def char_range(code: Column, _) -> tuple[Column, Column]:
        min_code = (
            F.when(code >= ord("a"), ord("a"))
            .when(code >= ord("A"), ord("A"))
            .otherwise(ord("0"))
        )
        return min_code, F.when(code >= ord("A"), 26).otherwise(10)

    codes = cipher.permute(
        F.transform(extract_matches(value, _ALPHANUMERIC), lambda char: F.ascii(char)),
        char_range,
        tweak,
    )
    return replace_matches(
        value, _ALPHANUMERIC, F.transform(codes, lambda code: F.char(code))
    )


def _pseudonymise_email(value: Column, cipher: FeistelCipher) -> Column:
    local_part = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)
    return F.concat_ws(
        "@", _permute_characters(local_part, cipher, F.lower(domain)), domain
    )


def _luhn_remainder(digits: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.reverse(digits),
        lambda digit, index: F.when(index % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10


def _pseudonymise_card(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a card number, preserving the two-digit network prefix and recomputing the Luhn check digit."""

    def permute_digits(digits: Column) -> Column:
        payload = F.slice(digits, 1, F.size(digits) - 1)
        payload = _transform_suffix(
            payload,
            2,
            lambda account: cipher.permute(account, lambda *_: (0, 10), F.lit("card")),
        )
        new_digits = let(
            payload,
            lambda payload: F.array_append(
                payload, (10 - _luhn_remainder(F.array_append(payload, 0))) % 10
            ),
        )
        return F.when(
            _luhn_remainder(digits) == 0, replace_matches(value, _DIGIT, new_digits)
        )

    return let(_extract_digits(value), permute_digits)


def _pseudonymise_grouped_cards(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise the card numbers in a run of four-digit groups. Every group is tried as a starting point, so a card
    preceded by another number is still detected."""

    def make_state(text: Column, untouched_from: Column) -> Column:
        return F.struct(text.alias("text"), untouched_from.alias("untouched_from"))

    def try_replace_at(state: Column, start: Column) -> Column:
        def update_state(card: Column) -> Column:
            new_state = make_state(
                F.overlay(state["text"], card, start), start + _CARD_WIDTH
            )
            return F.when(card.isNull(), state).otherwise(new_state)

        candidate = F.substr(value, start, F.lit(_CARD_WIDTH))
        return let(
            F.when(
                (start >= state["untouched_from"])
                & candidate.rlike(f"^{_CARD_NETWORK_PREFIX}"),
                _pseudonymise_card(candidate, cipher),
            ),
            update_state,
        )

    starts = F.sequence(
        F.lit(1), F.length(value) - _CARD_WIDTH + 1, F.lit(_GROUP_WIDTH)
    )
    initial_state = make_state(value, F.lit(1))
    return F.aggregate(
        starts,
        initial_state,
        try_replace_at,
        lambda state: F.when(state["untouched_from"] > 1, state["text"]),
    )


def _mod_97(text: Column) -> Column:
    def update_remainder(remainder: Column, number: Column) -> Column:
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    numbers = F.transform(
        extract_matches(text, _ALPHANUMERIC),
        lambda char: F.conv(char, 36, 10).cast("int"),
    )
    return F.aggregate(numbers, F.lit(0), update_remainder)


def _pseudonymise_iban(value: Column, cipher: FeistelCipher) -> Column:
    country = value.substr(1, 2)
    check_digits = value.substr(3, 2)
    account = F.substr(value, F.lit(5))

    def build_iban(account: Column) -> Column:
        return F.format_string(
            "%s%02d%s",
            country,
            98 - _mod_97(F.concat(account, country, F.lit("00"))),
            account,
        )

    is_valid = _mod_97(F.concat(account, country, check_digits)) == 1
    return F.when(
        is_valid, let(_permute_characters(account, cipher, country), build_iban)
    )


def _build_iban_pattern() -> str:
    """Build the IBAN regex. Listed countries match a fixed length, so a following word or number is not consumed."""
    country_patterns = (
        rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    )
    fallback_pattern = (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{0,2}\d)?)"
    )
    return rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(country_patterns)}|{fallback_pattern})"


def _pseudonymise_north_american_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a North American number so that valid area codes and exchanges still start with 2 to 9. Any ten digits
    after +1 are accepted, since a mistyped number is still PII."""

    def digit_range(digit: Column, index: Column) -> tuple[Column, Column]:
        is_leading = index.isin(0, 3)
        return F.when(is_leading & (digit >= 2), 2).otherwise(0), F.when(
            ~is_leading, 10
        ).when(digit >= 2, 8).otherwise(2)

    def permute_digits(digits: Column) -> Column:
        return _transform_suffix(
            digits,
            F.size(digits) - 10,
            lambda number: cipher.permute(number, digit_range, F.lit("phone")),
        )

    return replace_matches(value, _DIGIT, let(_extract_digits(value), permute_digits))


def _pseudonymise_international_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute all but the first three digits, which is enough to preserve any country code."""

    def permute_digits(digits: Column) -> Column:
        return _transform_suffix(
            digits,
            3,
            lambda number: cipher.permute(number, lambda *_: (0, 10), F.lit("phone")),
        )

    return replace_matches(value, _DIGIT, let(_extract_digits(value), permute_digits))


def _pseudonymise_ssn(value: Column, cipher: FeistelCipher) -> Column:
    def part_range(part: Column, index: Column) -> tuple[Column, Column]:
        is_high_area = (index == 0) & (part > 666)
        return F.when(is_high_area, 667).otherwise(1), F.when(
            is_high_area, 233
        ).otherwise(F.lit([665, 99, 9999])[index])

    parts = cipher.permute(
        F.split(value, "-").cast("array<int>"), part_range, F.lit("ssn")
    )
    formatted = let(
        parts,
        lambda parts: F.format_string("%03d-%02d-%04d", parts[0], parts[1], parts[2]),
    )
    return F.when(~value.rlike("^(?:000|666|9)|-00-|-0000"), formatted)


def _pseudonymise_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    def same_width_range(octet: Column, _) -> tuple[Column, Column]:
        width_index = F.length(octet.cast("string")) - 1
        return F.lit([0, 10, 100])[width_index], F.lit([10, 90, 156])[width_index]

    octets = F.split(value, r"\.").cast("array<int>")
    permuted = cipher.permute(octets, same_width_range, F.lit("ip"))
    return F.when(
        F.array_max(octets) <= 255, F.array_join(permuted.cast("array<string>"), ".")
    )


def _build_date_format(pattern: str, field_order: str) -> PiiFormat:
    """Build a format for dates with the given ``field_order``. Optional leading zeros are omitted from the output."""
    field_pattern = "[0-9]+|[A-Za-z]+"

    def pseudonymise_date(value: Column, cipher: FeistelCipher) -> Column:
        year, month, day = (
            extract_matches(value, field_pattern)[field_order.index(letter)]
            for letter in "ymd"
        )
        month_name_pos = F.array_position(F.lit(_MONTHS), month)
        month_number = F.when(
            month_name_pos > 0, month_name_pos.cast("string")
        ).otherwise(month)
        days = F.datediff(
            F.concat_ws("-", year, month_number, day).try_cast("date"),
            F.lit(_FIRST_DAY),
        )
        is_padded = (month_name_pos == 0) & (F.length(value) == 10)

        def format_date(new_date: Column) -> Column:
            def format_field(number: Column) -> Column:
                return F.when(is_padded, F.format_string("%02d", number)).otherwise(
                    number.cast("string")
                )

            month = F.when(
                month_name_pos > 0, F.lit(_MONTHS)[F.month(new_date) - 1]
            ).otherwise(format_field(F.month(new_date)))
            fields = {
                "y": F.year(new_date).cast("string"),
                "m": month,
                "d": format_field(F.dayofmonth(new_date)),
            }
            return replace_matches(
                value,
                field_pattern,
                F.array(*(fields[letter] for letter in field_order)),
            )

        return let(
            days,
            lambda days: F.when(
                days.isNotNull(), let(_permute_day(days, cipher), format_date)
            ),
        )

    return PiiFormat("date", pattern, pseudonymise_date)


def _permute_day(days: Column, cipher: FeistelCipher) -> Column:
    low_radix = _DAY_RADICES[0]
    symbols = F.array(days % low_radix, F.floor(days / low_radix).cast("int"))
    permuted = cipher.permute(
        symbols, lambda _, index: (0, F.lit(list(_DAY_RADICES))[index]), F.lit("date")
    )
    return let(
        permuted,
        lambda permuted: F.date_add(
            F.lit(_FIRST_DAY), permuted[0] + low_radix * permuted[1]
        ),
    )


_OCTET = r"(?:0|[1-9]\d{0,2})"
# Another four-digit group, unless it starts a date or a card number in 4-6-5 grouping.
_NEXT_CARD_GROUP = r"[ -]\d{4}(?![-/]\d\d[-/]|[ -]\d{6})"

# If two formats match the same text, the earlier one takes precedence.
FORMATS = (
    PiiFormat(
        "email",
        r"[\w.%+À-ɏ-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _pseudonymise_email,
    ),
    PiiFormat("iban", _build_iban_pattern(), _pseudonymise_iban),
    PiiFormat(
        "card",
        rf"(?!20)[2-6]\d{{12,18}}|{_CARD_NETWORK_PREFIX}\d{{15}}|3\d{{3}}[ -]\d{{6}}[ -]\d{{4,5}}",
        _pseudonymise_card,
    ),
    PiiFormat(
        "card",
        rf"{_CARD_NETWORK_PREFIX}\d{{3}}(?:[ -]\d{{4}}){{3}}(?:{_NEXT_CARD_GROUP}){{0,28}}",
        _pseudonymise_grouped_cards,
    ),
    PiiFormat(
        "phone",
        r"(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}|\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}",
        _pseudonymise_north_american_phone,
    ),
    PiiFormat("phone", r"\+[2-9](?:[ -]?\d){7,14}", _pseudonymise_international_phone),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    PiiFormat("ip", rf"{_OCTET}(?:\.{_OCTET}){{3}}", _pseudonymise_ip_address),
    _build_date_format(rf"{_YEAR}(?:-\d\d-|/\d\d/)\d\d", "ymd"),
    _build_date_format(
        rf"(?:(?:0?[1-9]|1[0-2])/\d\d?/|{_MONTH} \d\d?, ){_YEAR}", "mdy"
    ),
    _build_date_format(rf"\d\d?(?:\.\d\d?\.|/\d\d?/| {_MONTH} ){_YEAR}", "dmy"),
)
