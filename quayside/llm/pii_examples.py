"""Synthetic annotated sentences for training the built-in redactor.

Real PII is unsuitable for distribution as training data, so every value is generated from a
template and mixed with similar-looking negative examples.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

_EMPTY_MARKER = "¬"
# Each wildcard in a template is replaced with a random character from its character set.
WILDCARDS = {
    "#": "0123456789",
    "!": "23456789",
    "%": "0123456789abcdef",
    "&": "0123456789ABCDEF",
    "~": "aaeeiioubcdfghklmnprstvw",
    "?": "aeiolnrst" + 9 * _EMPTY_MARKER,
    "^": "ABCDEFGHJKLMNPRSTUVWXYZ",
    "*": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
}


class ExampleTemplate(NamedTuple):
    """Value formats and their surrounding text, with alternatives separated by ``|``.

    ``kind`` is the PII kind, or ``None`` for negative examples.
    """

    kind: str | None
    leads: str
    shapes: str
    tails: str = "|.|,"


_WORD = "~~????????"
_CARDS = "################|#### #### #### ####|####-####-####-####|####.####.####.####"
_IBANS = (
    "DE## #### #### #### #### ##|GB##^^^^##############|FR#########################"
)
_PHONES = (
    "(!##) !##-####|!##-!##-####|!##.!##.####|0! ## ## ## ##|0!# #### ####|0!##/#######"
)
_ID_NUMBERS = "#########|^########|^^######^|### ## ####"
_DIGESTS = f"{'%' * 32}|{'%' * 40}|{'&' * 40}|{'%' * 64}"
_NETWORK_ADDRESSES = (
    "2001:db8:%%%%:%%%%:%%%%:%%%:%%%%:%%%%|fe80::%%%%:%%%%:%%%%|&&:&&:&&:&&:&&:&&"
)
_OBFUSCATED_EMAILS = "|".join(
    f"{name}{at}{_WORD}{dot}~~?"
    for name in (_WORD, f"{_WORD}.{_WORD}", f"^{_WORD}##")
    for at, dot in [
        (" [at] ", " [dot] "),
        ("(at)", "."),
        (" at ", " dot "),
        (" @ ", "."),
    ]
)

EXAMPLE_TEMPLATES = [
    ExampleTemplate(
        "mailbox", "|||write to |email: |reach me, |contact ", _OBFUSCATED_EMAILS
    ),
    ExampleTemplate(
        "mailbox",
        "write to |email: |mail ",
        f"{_WORD} at {_WORD}.~~?|~.{_WORD} at ~~~~.org",
    ),
    ExampleTemplate(
        None, "|it is |now ", f"{_WORD} at {_WORD}.~~?|{_WORD} at www.{_WORD}.com"
    ),
    ExampleTemplate("host", "|client |IP address |device: |MAC ", _NETWORK_ADDRESSES),
    ExampleTemplate(
        None, "|at |time: |ratio ", "1#:3#:4#|#:1#:2#|#:#:#|0#:2#:5#:###|::"
    ),
    ExampleTemplate(
        "account", "|||card |Visa: |Karte |carte |tarjeta |account no. ", _CARDS
    ),
    ExampleTemplate("account", "|Amex |card: ", "3### ###### #####"),
    ExampleTemplate(
        "account", "card |account |bank account: ", "############|###############"
    ),
    ExampleTemplate("account", "|IBAN |IBAN: |Konto ", _IBANS),
    ExampleTemplate(
        None, "order |tracking no. |invoice: |serial |item ", f"{_CARDS}|############"
    ),
    ExampleTemplate(
        None, "|ISBN |GTIN |timestamp ", "978-#-###-#####-#|978##########|17###########"
    ),
    ExampleTemplate(
        "telephone",
        "||call |phone: |Tel. |mobile |fax |Telefon |téléphone |teléfono ",
        f"{_PHONES}|+1 (###) !##-####|+!# !## ####|00!# !# #######",
    ),
    ExampleTemplate(
        "telephone",
        "call |phone: |Tel. |cell ",
        "!#########|!##-####|!## ### ###|0!########",
    ),
    ExampleTemplate(
        None,
        "|order |ticket |part |SKU: ",
        "!######|!#######|!#########|!###-###|##-#####",
    ),
    ExampleTemplate(
        None,
        "|on |date: |from ",
        "20##-0#-1#|1#.0#.20##|0#/2#/19##|19##-20##|20##-1#-0# 1#",
    ),
    ExampleTemplate(
        None,
        "|total |revenue: ",
        "! ### ###|!#.###.###|!## ### ### ###",
        "| EUR| people",
    ),
    ExampleTemplate(
        None, "|scores |version ", "## ## ## ##|#.########|##.######|#.#.#####.###"
    ),
    ExampleTemplate("identity", "|SSN |social security number: ", "###-##-####"),
    ExampleTemplate(
        "identity", "SSN |passport no. |licence: |Ausweis |taxpayer id ", _ID_NUMBERS
    ),
    ExampleTemplate(None, "|model |part |invoice |ticket: ", _ID_NUMBERS),
    ExampleTemplate(
        "secret",
        'token = "|TOKEN = "|api_key=|secret: |Bearer |access key ',
        f"{_DIGESTS}|{'*' * 24}??|{'*' * 36}????",
        '|"',
    ),
    ExampleTemplate(
        "secret", "|key |use ", f"~~_{'*' * 32}|~~?-{'*' * 40}|^^^^^^##^^#^^^^#^^^^"
    ),
    ExampleTemplate(
        "secret",
        'password: |password = "|pwd=',
        f"********|^~~~{_WORD}##|****$****",
        '|"',
    ),
    ExampleTemplate(None, "commit |sha256: |checksum = |md5 |hash |build ", _DIGESTS),
    ExampleTemplate(None, "|uuid: ", "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%"),
    ExampleTemplate(None, "|see ", f"{_WORD}/20##/{_WORD}-{_WORD}-{_WORD}"),
    ExampleTemplate(
        None,
        f'{_WORD}: |{_WORD} = "|mode=',
        f"~~~~{_WORD}|^~~~{_WORD}|{_WORD}_{_WORD}(#)",
    ),
]
TEXT_PREFIXES = (
    f"|The |and then {_WORD} |{_WORD} {_WORD} |{_WORD} of the {_WORD}, |^{_WORD} ~~~. "
)


def generate_synthetic_examples(
    spark: SparkSession, num_rows: int = 12_000
) -> DataFrame:
    """Generate ``num_rows`` deterministic examples, each with a ``text`` and its PII ``spans``."""
    templates_sql = ", ".join(
        _map_sql(template._asdict()) for template in EXAMPLE_TEMPLATES
    )
    templates = spark.range(num_rows, numPartitions=4).selectExpr(
        "id",
        f"array({templates_sql})[CAST(id % {len(EXAMPLE_TEMPLATES)} AS int)] AS family",
        f"{_map_sql(WILDCARDS)} AS wildcards",
    )
    parts = templates.selectExpr(
        "family.kind",
        _sample_template_sql(repr(TEXT_PREFIXES), "opening"),
        _sample_template_sql("family.leads", "lead"),
        _sample_template_sql("family.shapes", "value"),
        _sample_template_sql("family.tails", "tail"),
    )
    start = "length(opening) + length(lead)"
    span = (
        f"named_struct('kind', kind, 'start', {start}, 'end', {start} + length(value))"
    )
    return parts.selectExpr(
        "concat(opening, lead, value, tail, ' and so on') AS text",
        f"IF(kind IS NULL, array(), array({span})) AS spans",
    )


def _sample_template_sql(choices: str, alias: str) -> str:
    """Build the SQL column ``alias``: pick a template and fill its wildcards by hashing ``id``."""
    options = f"split({choices}, '[|]', -1)"
    template = f"{options}[pmod(hash(id, '{alias}'), size({options}))]"
    char_index = f"pmod(hash(id, '{alias}', place), length(wildcards[sign]))"
    char = f"coalesce(substring(wildcards[sign], {char_index} + 1, 1), sign)"
    rendered = (
        f"array_join(transform(split({template}, ''), (sign, place) -> {char}), '')"
    )
    return f"replace({rendered}, '{_EMPTY_MARKER}') AS {alias}"


def _map_sql(entries: dict[str, str | None]) -> str:
    pairs = (
        f"{key!r}, {value!r}" for key, value in entries.items() if value is not None
    )
    return f"map({', '.join(pairs)})"
