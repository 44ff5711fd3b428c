"""Declared validity patterns and named formats.

The strings below must equal the patterns the retail metadata declares, so they are
stated verbatim. Java regexes: ``$`` also matches before a final newline, so every check
that must match a whole value uses ``rlike`` on the untouched value and these anchors as
declared (a trailing newline is stripped by trimming before cleansing anyway).
"""

# Declared column patterns: email, phone, ISO date, discount fraction, three-letter code.
EMAIL = r"^[a-zA-ZÀ-ÿĀ-ſƀ-ȳ0-9.\-_%+]+@[a-zA-ZÀ-ÿĀ-ſƀ-ȳ0-9.\-_%]+\.[A-Za-z]{2,4}$"
PHONE = r"^(\+?\d{1,3}[\s\.\-]?)?(\(0?\d{1,5}\)[\s\.\-]?|\d{1,5}[\s\.\-]?)?(\d{1,4}[\s\.\-]?){1,5}(x|ext\.?|#)?\d{1,6}?$"
DATE = r"^\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])$"
FRACTION = r"^0(\.\d+)?$|^1(\.0+)?$"
CODE = r"^[A-Z]{3}$"
TIMESTAMP = r"^\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01]) ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"

# Named formats of the quality checks: "positive" admits zero, since dry days have 0 rain.
FORMATS = {
    "email": EMAIL,
    "phone number": PHONE,
    "date inverse": DATE,
    "positive integer": r"^\d+$",
    "decimal point": r"^-?\d+(\.\d+)?$",
    "positive decimal point": r"^\d+(\.\d+)?$",
}
