"""Normalization and validation of Brazilian phone numbers.

Each source system uses its own phone format, so there are several normalizers. `canonical`
produces the join key used to match people across systems.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    length,
    lit,
    regexp_replace,
    rlike,
    substring,
    translate,
    when,
)

from ringfence.functions.text import as_column


def has_digit(phone: Column | str) -> Column:
    """Return whether the string contains an ASCII digit, or null for null input."""
    phone = as_column(phone)
    # Fast path: nearly all numbers start with a digit, and a range check is far cheaper than regex.
    return ((phone >= "0") & (phone < ":")) | phone.rlike("[0-9]")


def extract_digits(phone: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(phone, "[^0-9]+", "")


def canonical(phone: Column | str) -> Column:
    """Normalize a phone number to digits without the country code, or null if it has no digits.

    A leading 55 is stripped only from 12- or 13-digit numbers, because 55 is also an area code.
    """
    national_number = regexp_replace(extract_digits(phone), "^55(?=[0-9]{10,11}$)", "")
    # Check the two most common formats first, which halves the cost on a call log.
    is_standard_format = rlike(phone, lit(r"^(?:55)?[0-9]{11}\z"))
    return when(is_standard_format, last_11_chars(phone)).when(
        has_digit(phone), national_number
    )


def without_55(phone: Column | str) -> Column:
    """Extract the digits and strip one leading 55, regardless of length."""
    return regexp_replace(extract_digits(phone), "^55", "")


def last_11_chars(phone: Column | str) -> Column:
    """Return the last 11 characters, or all of them if there are fewer."""
    return substring(phone, -11, 11)


def last_11_digits(phone: Column | str) -> Column:
    """Return the last 11 digits, or all of them if there are fewer."""
    return last_11_chars(extract_digits(phone))


def last_11_stripped(phone: Column | str) -> Column:
    """Return the last 11 characters after removing parentheses, hyphens and spaces."""
    return last_11_chars(translate(phone, "()- ", ""))


def from_chat_id(contact_id: Column | str) -> Column:
    """Extract the phone number from a chat contact id: the 11 characters after the country code."""
    return substring(contact_id, 3, 11)


def build_phone_number(area_code: Column | str, number: Column | str) -> Column:
    """Concatenate area code and number. Nulls are treated as empty, so the result is never null."""
    return concat_ws("", area_code, number)


def is_mobile(phone: Column | str) -> Column:
    """Return whether a digits-only number has 11 digits, the third being 9. False for null."""
    return rlike(phone, lit(r"^[0-9]{2}9[0-9]{8}\z")).eqNullSafe(True)


def is_dialable(phone: Column | str) -> Column:
    """Return whether a canonical number has a valid landline or mobile length. False for null."""
    return length(phone).isin(10, 11).eqNullSafe(True)
