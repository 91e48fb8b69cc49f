"""Account numbers, stand-in owners and IBAN validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankfeeds.functions.text import remove_spaces


def account_number(key: Column) -> Column:
    """Decimal digits of the key, left-padded with zeros to 8; never cut."""
    return F.format_string("%08d", key.cast("long"))


def account_mask(number: Column) -> Column:
    """The last four characters of an account number."""
    return F.substring(number, -4, 4)


# Invented word lists for stand-in owners.  Any values would do; they only
# need to look like a name and a US address.
GIVEN_NAMES = [
    "Alma", "Bruno", "Celia", "Dorian", "Edda", "Felix", "Greta", "Hugo", "Ines", "Jonas",
    "Kira", "Lionel", "Mara", "Nils", "Olga", "Pavel", "Quinn", "Rosa", "Silas", "Tilda",
    "Ugo", "Vera", "Wendel", "Xenia", "Yara", "Zeno", "Amos", "Beryl", "Cyrus", "Della",
]
FAMILY_NAMES = [
    "Abernet", "Brightwater", "Calloway", "Dunmore", "Eastwick", "Fairholm", "Greaves",
    "Hollins", "Ivers", "Jessop", "Kettering", "Lowell", "Marsh", "Northcott", "Osgood",
    "Pembrey", "Quarles", "Rowntree", "Stanway", "Thornbury", "Underhill", "Vance",
    "Whitlock", "Yardley", "Ashgrove", "Birchall", "Coldridge", "Dewhurst", "Elston", "Fenwick",
]
STREET_NAMES = [
    "Maple", "Cedar", "Willow", "Aspen", "Juniper", "Harbor", "Meadow", "Ridge", "Sycamore",
    "Chestnut", "Orchard", "Lakeview", "Hillcrest", "Brookside", "Pinecrest", "Foxglove",
    "Magnolia", "Larkspur", "Riverbend", "Stonegate",
]
STREET_TYPES = ["St", "Ave", "Rd", "Ln", "Dr", "Ct", "Way", "Pl", "Blvd", "Ter"]
CITIES = [
    "Brookfield", "Cedar Falls", "Clearwater", "Fairview", "Glenwood", "Greenville",
    "Kingston", "Lakewood", "Milford", "Oakridge", "Riverside", "Salem", "Springdale",
    "Westfield", "Ashland", "Bristol", "Dayton", "Franklin", "Georgetown", "Hudson",
]
# US state postal codes.
US_STATES = [
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA", "HI", "ID", "IL", "IN",
    "IA", "KS", "KY", "LA", "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV",
    "NH", "NJ", "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC", "SD", "TN",
    "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY",
]


def _draw(seed: int, key: Column, field: str, modulus: int) -> Column:
    """A value in [0, modulus) that depends only on seed, key and field."""
    return F.pmod(F.xxhash64(F.lit(int(seed)), key, F.lit(field)), F.lit(modulus))


def _pick(seed: int, key: Column, field: str, words: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]),
                        (_draw(seed, key, field, len(words)) + 1).cast("int"))


# Stand-in phone numbers count from here; the two sides of the range make up its 70 million numbers.
FIRST_PHONE, PHONE_SIDES = 830000000, (8750, 8000)


def phone_number(index: Column, seed: int = 42) -> Column:
    """A stand-in phone number: different for any 70 million successive values of ``index``.

    The index, taken as a pair of digits of the two sides, is shuffled within the
    range: each digit in turn is moved by an amount that depends on the other one,
    which can be undone, so no two indexes meet.
    """
    a, b = PHONE_SIDES
    left, right = F.pmod(F.floor(index / F.lit(b)), F.lit(a)), F.pmod(index, F.lit(b))
    for step in range(2):
        left = F.pmod(left + _draw(seed, right, f"phone_left_{step}", a), F.lit(a))
        right = F.pmod(right + _draw(seed, left, f"phone_right_{step}", b), F.lit(b))
    return F.concat(F.lit("+353"), (F.lit(FIRST_PHONE) + left * F.lit(b) + right).cast("bigint").cast("string"))


def person_name(key: Column, seed: int = 42) -> Column:
    """An invented given and family name."""
    return F.concat_ws(" ", _pick(seed, key, "given", GIVEN_NAMES), _pick(seed, key, "family", FAMILY_NAMES))


def pseudonym_columns(key: Column, seed: int = 42) -> dict[str, Column]:
    """Stand-in owner fields for a key: name, phone, email and a US address.

    Every value is a pure function of ``seed`` and the whole number ``key``, so it
    does not depend on partitioning or row order.  Up to 70 million successive keys
    have different phone numbers.  This is not anonymisation.
    """
    name, phone = person_name(key, seed), phone_number(key, seed)
    email = F.concat(F.replace(F.lower(name), F.lit(" "), F.lit(".")), F.lit("@example.com"))
    street = F.concat_ws(" ", (_draw(seed, key, "house", 9899) + 100).cast("string"),
                         _pick(seed, key, "street", STREET_NAMES),
                         _pick(seed, key, "street_type", STREET_TYPES))
    postal = F.format_string("%05d", (_draw(seed, key, "zip", 98999) + 1000).cast("int"))
    return {
        "name": name,
        "phone": phone,
        "email": email,
        "street": street,
        "city": _pick(seed, key, "city", CITIES),
        "region": _pick(seed, key, "region", US_STATES),
        "postal_code": postal,
        "country": F.lit("US"),
    }


def iban_normalized(iban: Column) -> Column:
    """IBAN with all whitespace removed, upper-cased."""
    return F.upper(remove_spaces(iban))


def iban_valid(normalized: Column) -> Column:
    """ISO 13616 check: shape, length 15-34 and mod-97 remainder 1.

    The first four characters move to the end, letters become 10..35, and the
    remainder is folded digit by digit so no big integers are needed.
    """
    rearranged = F.concat(F.substring(normalized, 5, 64), F.substring(normalized, 1, 4))
    chars = F.filter(F.split(rearranged, ""), lambda c: c != "")
    digits = F.array_join(
        F.transform(chars, lambda c: F.when(c.rlike("^[A-Z]$"), (F.ascii(c) - 55).cast("string"))
                    .otherwise(c)), "")
    remainder = F.aggregate(
        F.filter(F.split(digits, ""), lambda c: c != ""), F.lit(0).cast("long"),
        lambda acc, d: (acc * 10 + d.try_cast("long")) % 97)
    shape_ok = (F.length(normalized).between(15, 34)
                & normalized.rlike(r"^[A-Z]{2}[0-9]{2}[A-Z0-9]+$"))
    return F.coalesce(F.when(shape_ok, remainder == 1), F.lit(False))
