"""A small labelled PII dataset for bootstrapping the tagger when no annotated text is available.

All names, numbers and keys are synthetic, generated at random from the templates below.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.pii_patterns import luhn_check_digit
from riskloom.llm.word_shapes import CUES
from riskloom.sources.tables import create_local_df

EXAMPLE_SCHEMA = {
    "text": "string",
    "spans": "array<struct<kind string, start bigint, stop bigint>>",
}

# Template syntax: ``{kind:...}`` is a labelled span and ``<a|b>`` a choice. ``9`` is a digit, ``~`` a
# word, ``^`` a capitalised word and ``§`` an upper-case word. ``F``, ``Z`` or ``Y`` followed by
# ``*n`` is a key of n hexadecimal, upper-case or mixed-case characters respectively.
PII_TEMPLATES = (
    "{email:<~|~.~|~.99|~_~|^.^|~99|~+~>@<~|~9|~9.~|~-~>.<com|org|net>}",
    "{ip:<9|99|199>.<9|99|199>.<9|99|199>.<9|99|199>}",
    "{card:<9999999999999999|999999999999999|9999 9999 9999 9999|9999-9999-9999-9999>}",
    "{phone:+<9|99> <(999) 999-9999|999 999 9999|99 9999 9999>}",
    "<Phone:|Tel.|call|fax|mobile|~> {phone:<999-999-9999|999.999.9999>}",
    "<Phone:|Tel.|call|~> ({phone:999) 999-9999}",
    "<Phone:|Tel.|call|fax|mobile> {phone:<999 999 9999|9999 9999999|9999999999>}",
    "<Mr.|Mr|Mrs.|Dr.|Prof.|Herr|Frau|Madame|Monsieur> {person:<^|^ ^|^ ^>}",
    "<Dear|Regards,|Sincerely,|Attn:> {person:<^|^ ^>}",
    "<name is|Name:|Surname:> {person:<^|^ ^|^ ^>}",
    "{address:<9|99|999|9999> ^ <Street|Avenue|Road|Lane|Drive|Boulevard>}",
    "<SSN|SSN:|~> {identifier:999-99-9999}",
    "<passport|Passport:> {identifier:<C99999999|999999999>}",
    "<IBAN|IBAN:> {identifier:<DE|ES|GB>99999999999999999999}",
    "<password|passwd|secret|token|api_key><=|: | = >{secret:<F*12|F*18|F*32|Y*10|Y*24|^99>}",
    '<password|secret|token|apikey><=|: | = >"{secret:<F*16|F*32|F*40|Y*20|Y*40>}"',
    "Bearer {secret:<Y*32|Y*48|F*64>}",
    "{secret:<AKIAZ*16|AKIAZ*16|ghp_Y*36|sk_live_Y*24>}",
)
NON_PII_TEMPLATES = (
    "<9|99|999|9999|99999|9999999|9.9|99.99|9,999|$99.99|99%|9-9|99 999>",
    "<9999-99-99|99.99.9999|99/99/9999|99:99|9999-9999|9 ^ 9999|^ 99, 9999>",
    "<version|Version|release|^> <9|9.9|9.99.9|v9.9.9>",
    "<order|invoice|ISBN> <9999999999|999-9-99-999999-9|Z*8>",
    "<^ ^|^ ^ ^|^ ^ ^ ^ ^ ^ ^ ^ ^ ^|^, ^ ^|99 ^ ^|^ Street|^-^>",
    "<^, ^, ^, ^, ^, ^, ^, ^, ^, ^, ^, ^|^. ^. ^. ^. ^. ^. ^. ^. A>",
    "<§|§ §-§ 9.9|§§|§ § § §|§§§|É§! É§§!|ÜBERGRÖSSE|AB9|~9>",
    '<~.~.com|https://~.~.org/~/9999|~_~.py|@~|#~|~-~|~/~|~\'s|(~)|"~">',
    "<~***|~&&&|^,###|~.$$$|~~~%%%|~ - ~|§,!!|~?|~...>",
    "<~~~|^~~|~~~~~|^~~~~>",
    "<password|token|secret|name|call|dear|road> <~|is ~|~ ~. ^>",
)

_CHOICE_RE = re.compile("<(.*?)>")
_SPAN_RE = re.compile(r"\{(\w+):(.*?)\}")
_PLACEHOLDER_RE = re.compile(r"([FZY])\*(\d+)|[9~^§]")
_KEY_ALPHABETS = {
    "F": "0123456789abcdef",
    "Z": string.ascii_uppercase + "234567",
    "Y": string.ascii_letters + string.digits,
}
_LETTERS = string.ascii_lowercase + "éü"
_CUE_WORDS = " ".join(CUES).split()


def generate_synthetic_examples(
    spark: SparkSession, count: int = 2_000, seed: int = 0
) -> DataFrame:
    """Generate labelled lines matching ``EXAMPLE_SCHEMA``, half of which contain no PII."""
    rng = random.Random(seed)
    templates = [
        rng.choice(NON_PII_TEMPLATES if i % 2 else PII_TEMPLATES) for i in range(count)
    ]
    return create_local_df(
        spark,
        [_generate_example(template, rng) for template in templates],
        EXAMPLE_SCHEMA,
    )


def _generate_example(template: str, rng: random.Random) -> dict:
    def generate_filler() -> list[str]:
        filler_templates = [
            "~",
            "^",
            "~,",
            "~. ^",
            "§",
            "~~~",
            rng.choice(_CUE_WORDS) + " ~",
        ]
        return rng.choices(filler_templates, [20, 3, 2, 3, 1, 1, 1], k=rng.randrange(6))

    def fill_placeholder(placeholder: re.Match) -> str:
        if placeholder[1]:
            return "".join(
                rng.choices(_KEY_ALPHABETS[placeholder[1]], k=int(placeholder[2]))
            )
        word = "".join(rng.choices(_LETTERS, k=rng.randint(1, 10)))
        replacements = {
            "9": rng.choice(string.digits),
            "~": word,
            "^": word.title(),
            "§": word.upper(),
        }
        return replacements[placeholder[0]]

    variant = _CHOICE_RE.sub(lambda match: rng.choice(match[1].split("|")), template)
    line = " ".join(
        [
            *generate_filler(),
            variant + rng.choice(["", "", "", ",", "."]),
            *generate_filler(),
        ]
    )
    prefix, *span_parts = _SPAN_RE.split(_PLACEHOLDER_RE.sub(fill_placeholder, line))
    if not span_parts:
        return {"text": prefix, "spans": []}
    kind, value, suffix = span_parts
    if kind == "card":
        value = value[:-1] + luhn_check_digit(re.sub("[ -]", "", value[:-1]))
    span = {"kind": kind, "start": len(prefix), "stop": len(prefix) + len(value)}
    return {"text": prefix + value + suffix, "spans": [span]}
