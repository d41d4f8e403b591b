"""PII regex patterns and classifier features, expressed in SQL.

The patterns are written so that Java matches them in linear time and without recursion, even on
long runs of digits or letters: they are anchored to the start of a run and use possessive
quantifiers.
"""

from quayside.llm.span_sql import let

_DIGITS = "regexp_replace(span.value, '[^0-9]', '')"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _luhn_check_sql(digits: str) -> str:
    digit = f"ascii(substring({digits}, -place, 1)) - 48"
    term = f"IF(place % 2 = 1, {digit}, array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[{digit}])"
    checksum = (
        f"aggregate(sequence(1, length({digits})), 0, (sum, place) -> sum + {term})"
    )
    return f"IF(length({digits}) >= 13 AND length({digits}) <= 19, {checksum} % 10 = 0, false)"


# Formats that are always redacted: a regex and a SQL predicate that validates the matched `span`.
STRICT_PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": (
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        rf"span.value RLIKE r'^(?:{_OCTET}\.){{3}}{_OCTET}$'",
    ),
    "card": (
        r"[0-9](?:[ -]?[0-9])++",
        let("digits", _DIGITS, _luhn_check_sql("digits")),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", f"{_DIGITS} RLIKE '^.{{9,15}}$'"),
}

# High-recall patterns whose matches may overlap each other and the strict matches.
CANDIDATE_PATTERNS = {
    "mailbox": (
        r"(?<![\w.+-])[\w.+-]{1,64}+(?: ?@ ?| ?[\[(](?i:at)[\])] ?| (?i:at) )[\w-]{1,63}+"
        r"(?:(?:\.| \. | ?[\[(](?i:dot)[\])] ?| (?i:dot) )[\w-]{2,63}+){1,4}"
    ),
    "host": r"(?<![\w:])\p{XDigit}{0,4}+(?::\p{XDigit}{0,4}+){2,7}(?![\w:])",
    "account": (
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"
        r"|(?<!\w)[0-9](?:[ .-]?[0-9]){11,18}(?!\w)"
    ),
    "telephone": r"(?<![\w+(])[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,13}(?!\w)",
    "identity": (
        r"(?<![\w-])(?:[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}|[A-Z]{1,2}[0-9]{6,8}[A-Z]?)(?![\w-])"
    ),
    "secret": (
        r"(?<![\w+/-])(?=[A-Za-z_+/-]{0,64}+[0-9])[\w+/-]{20,}+={0,2}"
        r"|(?<=[=:] ?[\x22\x27]?)[^\s\x22\x27/=:][^\s\x22\x27]{5,}+"
    ),
}

# A text that fails this prefilter cannot match any strict or candidate pattern.
PREFILTER_PATTERN = r"[0-9@=:(\[]| (?i:at) [\w-]++(?:\.| \. | (?i:dot) )[\w-]"

# Keywords that suggest PII when they appear shortly before a candidate.
CONTEXT_KEYWORDS = {
    "contact": "call|phone|telephone|tel|mobile|cell|fax|contact|telefon|téléphone|teléfono",
    "mail": "mail|email|write|reach|contact|courriel|correo",
    "payment": "card|visa|amex|iban|account|bank|karte|konto|carte|compte|tarjeta|cuenta",
    "person": "ssn|security|passport|licence|license|taxpayer|ausweis|passeport|pasaporte",
    "access": "password|passwd|pwd|secret|token|key|apikey|bearer|credentials?|passwort|contraseña",
    "network": "ip|ipv6|mac|host|client|address|device",
}
# Keywords that suggest a candidate is not PII. False negatives cost more than false positives,
# so these must be adjacent to the candidate.
NON_PII_LABELS = (
    "order|invoice|tracking|isbn|gtin|sku|part|item|ticket|serial|model|patent|version|build"
    "|commit|sha1|sha256|md5|checksum|hash|uuid|timestamp|total|population|revenue|price"
)
UNITS = "usd|eur|dollars|euros|bytes|km|kg|ms|people|units"


def _count(char_class: str) -> str:
    return f"least(length(regexp_replace(span.value, r'[^{char_class}]', '')), 64)"


def _regex_feature_sql(field: str, pattern: str) -> str:
    return f"CAST(span.{field} RLIKE r'{pattern}' AS int)"


# Small integer features of the candidate `span`: format features, then context features.
FEATURES = {
    **{
        f"is_{kind}": f"CAST(span.kind = '{kind}' AS int)"
        for kind in CANDIDATE_PATTERNS
    },
    "length": "least(length(span.value), 64)",
    "digits": _count("0-9"),
    "small_letters": _count("a-z"),
    "capitals": _count("A-Z"),
    "spaces": _count(" "),
    "dots": _count("."),
    "dashes": _count("-"),
    "colons": _count(":"),
    "slashes": _count("/"),
    "brackets": _count(r"()\[\]"),
    "at_signs": _count("@"),
    "passes_luhn": f"CAST({let('digits', _DIGITS, _luhn_check_sql('digits'))} AS int)",
    "is_hexadecimal": _regex_feature_sql("value", r"^\p{XDigit}++$"),
    "has_dialling_prefix": _regex_feature_sql("value", "^[+(0]"),
    "ends_in_four_digits": _regex_feature_sql("value", "[ .-][0-9]{4}$"),
    "spells_dot": _regex_feature_sql("value", r"(?i)\bdot\b"),
    "has_year": _regex_feature_sql(
        "value", r"^(?:19|20)\d\d[ ./-]|^\d\d[./]\d\d[./](?:19|20)\d\d"
    ),
    "has_thousands": _regex_feature_sql("value", "^[0-9]{1,3}(?:[ .][0-9]{3})++$"),
    **{
        f"{name}_cue": _regex_feature_sql(
            "before", rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})"
        )
        for name, keywords in CONTEXT_KEYWORDS.items()
    },
    "is_labelled_harmless": _regex_feature_sql(
        "before", rf"(?i)\b(?:{NON_PII_LABELS})(?: no| number| id)?\W*$"
    ),
    "is_assigned": _regex_feature_sql("before", r"[=:] ?[\x22\x27]?$"),
    "has_unit": _regex_feature_sql("after", rf"^ ?(?i:%|€|(?:{UNITS})\b)"),
}
FEATURES_SQL = f"array({', '.join(FEATURES.values())})"
