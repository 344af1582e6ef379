"""Synthetic training data to bootstrap the PII tagger until real labelled text is available.

All values are fake: templates are filled with random characters and surrounded by random words.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

LABELLED_SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"

# In a template, <d3> expands to three digits and <l3-8> to between three and eight lowercase letters.
_ALPHABETS = {
    "d": string.digits,
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "x": "0123456789abcdef",
    "k": string.ascii_letters + string.digits,
}
_PLACEHOLDER_PATTERN = re.compile(r"<([dluxk])(\d+)(?:-(\d+))?>")

# Value templates for each PII kind.
_PII_TEMPLATES = {
    "email": (
        "<l3-9>@<l4-9>.<l2-3>",
        "<l2-8>.<l3-9><d0-2>@<l4-8><d0-1>.<l4-7>.<l2-3>",
        "<l3-9> [at] <l4-9> [dot] <l2-3>",
        "<l3-9> (at) <l4-9>.<l2-3>",
        "<l3-9>[at]<l4-9>.<l2-3>",
    ),
    "ip": (
        "<x4>:<x3-4>:<x4>:<x1-4>:<x1-4>:<x4>:<x3-4>:<x4>",
        "<x4>:<x3-4>::<x4>:<x1-4>",
    ),
    "card": ("<d16>", "<d4> <d4> <d4> <d4>", "<d4>-<d4>-<d4>-<d4>", "<d4> <d6> <d5>"),
    "phone": (
        "(<d3>) <d3>-<d4>",
        "<d3>-<d3>-<d4>",
        "<d3>.<d3>.<d4>",
        "0<d2> <d4> <d4>",
        "0<d1> <d2> <d2> <d2> <d2>",
        "0<d2-4>/<d6-8>",
        "+<d1> (<d3>) <d3>-<d4>",
        "+<d2> <d2-3> <d3-4> <d4>",
    ),
    "ssn": ("<d3>-<d2>-<d4>",),
    "iban": ("<u2><d2> <d4> <d4> <d4> <d4> <d2>", "<u2><d18-25>", "<u2><d2><u4><d14>"),
    "secret": ("<x32>", "<x40>", "<x64>", "<k28-48>", "<l2-4>_<k24-40>"),
}
# Prefixes that may precede a value but are not part of its span. Secrets always have one.
_CONTEXT_PREFIXES = {
    "email": ("mail: ", "contact "),
    "ip": ("host ", "IP: "),
    "card": ("card ", "Visa: "),
    "phone": ("call ", "Tel: ", "phone: "),
    "ssn": ("SSN: ",),
    "iban": ("IBAN ", "account: "),
    "secret": (
        'token = "',
        "api_key = '",
        "password: ",
        "secret: ",
        "Bearer ",
        'key = "',
        "token=",
    ),
}
# Negative examples: numbers and codes that are not PII.
_NON_PII_TEMPLATES = (
    "<d1-3>",
    "<d1-2>",
    "<d4-9>",
    "19<d2>",
    "(20<d2>)",
    "19<d2>-20<d2>",
    "20<d2>, 20<d2>, 20<d2>, 20<d2>",
    "<d1-3> <d1-3> <d1-3> <d1-3> <d1-3>",
    "<d1-3>.<d1-4>",
    "<d1>.<d1-2>.<d1-2>",
    "<d1-3>.<d1-3>.<d1-4>.<d1-3>",
    "v<d1>.<d1>",
    "version <d1>.<d1>",
    "<u2> <u2>-<u2> <d1>.<d1>",
    "$<d1-3>,<d3>.<d2>",
    "<d1-3>,<d3>,<d3>",
    "<d1-3> <d3> <d3>",
    "<d1-2>%",
    "+<d1-2>",
    "20<d2>-<d2>-<d2>",
    "20<d2>-<d2>-<d2>T<d2>:<d2>:<d2>",
    "<d2>/<d2>/<d4>",
    "<d2>.<d2>.<d4>",
    "<d2>:<d2>",
    "<d2>:<d2>:<d2>",
    "<d2-3>-<d2-3>",
    "[<d1-2>]",
    "[<l3-8>]",
    "(<l3-8>)",
    "(<l1-8> <l2-8>)",
    "@<l4-9>",
    "<l1-8><d1-6>",
    "<d1-4><l1-4>",
    "<u1-4>-<d1-4>",
    "<l1-8> = <d1-4>",
    '<l1-8> = "<l2-8><d1>"',
    "ISBN 978-<d1>-<d2>-<d6>-<d1>",
    "commit <x40>",
    "<x7-12>",
    "<x32>",
    "<x8>-<x4>-<x4>-<x4>-<x12>",
    "https://<l4-9>.<l3>/<l2-8>/<d2-6>",
)
# Words that can precede or be part of a PII value but usually occur in ordinary prose.
_DISTRACTOR_WORDS = "at At dot key password secret token call phone card account contact mail host".split()


def generate_synthetic_examples(
    spark: SparkSession, size: int = 3_000, seed: int = 0
) -> DataFrame:
    """Generate ``size`` short texts with labelled ``spans``. About half the values are not PII."""
    rng = random.Random(seed)
    examples = [_generate_example(rng) for _ in range(size)]
    for example in examples[::5]:
        for _ in range(2):
            example["text"] += f"{rng.choice(_DISTRACTOR_WORDS)} " * rng.randint(1, 3)
            example["text"] += _random_words(rng)
    return spark.createDataFrame(pa.Table.from_pylist(examples), LABELLED_SCHEMA)


def _generate_example(rng: random.Random) -> dict:
    text, spans = _random_words(rng), []
    for _ in range(rng.randint(1, 2)):
        if rng.random() < 0.5:
            text += _fill_template(rng.choice(_NON_PII_TEMPLATES), rng)
        else:
            kind = rng.choices(
                list(_PII_TEMPLATES),
                [len(templates) + 2 for templates in _PII_TEMPLATES.values()],
            )[0]
            prefix = (
                rng.choice(_CONTEXT_PREFIXES[kind])
                if kind == "secret" or rng.random() < 0.25
                else ""
            )
            start = len(text + prefix)
            value = _fill_template(rng.choice(_PII_TEMPLATES[kind]), rng)
            spans.append({"kind": kind, "start": start, "end": start + len(value)})
            text += prefix + value + (prefix[-1] if prefix.endswith(('"', "'")) else "")
        text += _random_separator(rng) + _random_words(rng)
    return {"text": text, "spans": spans}


def _random_words(rng: random.Random) -> str:
    count = rng.randint(0, 4)
    templates = rng.choices(("<l1-14>", "<u1><l1-12>", "<u1-9>"), (16, 4, 1), k=count)
    return "".join(
        _fill_template(template, rng) + _random_separator(rng) for template in templates
    )


def _random_separator(rng: random.Random) -> str:
    return rng.choices((" ", ", ", ". ", ": ", "! "), (24, 3, 3, 1, 1))[0]


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        alphabet, min_length, max_length = match.groups()
        length = rng.randint(int(min_length), int(max_length or min_length))
        return "".join(rng.choices(_ALPHABETS[alphabet], k=length))

    return _PLACEHOLDER_PATTERN.sub(expand_placeholder, template)
