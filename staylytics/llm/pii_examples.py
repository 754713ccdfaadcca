"""Synthetic labelled sentences for training the built-in span model. They contain no real data.

Template placeholders: # is a digit, ~ a hexadecimal digit, ^ an upper-case letter, % a letter or digit,
{w} a word, {W} a capitalised word, {G} a common given name, {n} a small number and {b} a number below 256.
"""

import random
import re
import string

from staylytics.llm.pii_patterns import Span, extract_digits, passes_luhn

# Maps each entity kind to (value templates, context prefixes).
ENTITY_TEMPLATES = {
    "email": (
        (
            "{w}@{w}.com",
            "{w}.{w}@{w}.org",
            "{w}.##@{w}#.{w}.com",
            "{w}_{w}@{w}.net",
            "{w} @ {w}.com",
        )
        + (
            "{w} at {w} dot com",
            "{w} at {w} dot org",
            "{w} [at] {w} [dot] com",
            "{w}(at){w}(dot)net",
        )
        + (
            "{w} [AT] {w} [DOT] com",
            "{w} AT {w} DOT org",
            "{w} [at] {w}.com",
            "{w} [at] {w}.org",
        ),
        ("", "", "email ", "write to ", "contact: "),
    ),
    "ip": (
        (
            "{b}.{b}.{b}.{b}",
            "{b}.{b}.{b}.{b}",
            "2001:db8:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~",
        ),
        ("", "", "IP ", "from host "),
    ),
    "card": (
        (
            "################",
            "#### #### #### ####",
            "####-####-####-####",
            "#### ###### #####",
            "####.####.####.####",
        ),
        ("", "", "card ", "paid with "),
    ),
    "phone": (
        (
            "+1 (###) ###-####",
            "+## ## #### ####",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
        )
        + ("0## #### ####", "0# ## ## ## ##"),
        ("", "", "call ", "tel: ", "phone "),
    ),
    "ssn": (("###-##-####",), ("", "SSN ", "social security number ")),
    "iban": (
        (
            "^^## #### #### #### #### ##",
            "^^####################",
            "^^## ^^^^ #### #### #### ##",
        ),
        ("", "IBAN "),
    ),
    "secret": (
        ("~" * 40, "~" * 32, "%" * 30 + "#%"),
        ('token = "', 'secret = "', "api key: ", "password=", "Bearer "),
    ),
    "name": (
        ("{W} {W}", "{W} {W}", "{G} {W}", "{W}", "{W} ^. {W}", "{W} {W}-{W}"),
        (
            "Mr ",
            "Mr. ",
            "Mrs. ",
            "Ms ",
            "Dr. ",
            "Prof. ",
            "Herr ",
            "Frau ",
            "Mme ",
            "Sr. ",
            "Sra. ",
            "Dear ",
        )
        + (
            "my name is ",
            "Name: ",
            "Regards, ",
            "Regards,\r\n",
            "Sincerely,\n",
            "Thanks, ",
        )
        + ("Hi ", "Hello ", "Please call ", "ask ", "contact "),
    ),
    "address": (
        (
            "{n} {W} Street",
            "{n} {W} Road",
            "{n} {W} Avenue",
            "{n} {W} {W} Lane",
            "{n} {W} Drive",
            "{n} rue {W}",
        ),
        ("", "", "lives at ", "address: "),
    ),
}
# Hard negatives: numbers and context cues that are not PII.
NEGATIVE_TEMPLATES = (
    *(
        "{n}",
        "{n} {w}",
        "{n}. {W}",
        "{n} {W}",
        "{n} {W} {W}",
        "in 19##",
        "20##-0#-1#",
        "1#/0#/20##",
        "1#:##",
    ),
    *(
        "version #.#",
        "Version #.#.##",
        "{W} {W}, version #",
        "^^ ^^-^^ #.#",
        "$#,###.##",
        "##.# kg",
        "pages ##-###",
    ),
    *(
        "order ########",
        "ISBN 978-#-###-#####-#",
        "9##.9##.{b}.{b}",
        "commit " + "~" * 40,
        "19##-20##",
        "## ## ##",
    ),
    *(
        "the dot {w}",
        "at the dot",
        "@{w}",
        "Dear {w}",
        "Dear all",
        "Dear Sir",
        "the name is {w}",
        "#,###,###",
    ),
    *("{n} and {W}", "{n} {w} {W}", "{W} {n} of {W} {n}"),
    *(
        "{W} {W}",
        "the {W} {W}",
        "{W} {W} {W}",
        "{w}. {W} {W}",
        "^^^ ^^^^",
        "Hi all",
        "Hello {w}",
        "Please call {w}",
    ),
    *(
        "{w}*** {w}&&& {w}$$$",
        "^^^!! ^^!!",
        "| {w} | {W} |",
        "{w} at {w}",
        "{w} at {w}. {W}",
        "[{w}] {w}",
    ),
)
_GIVEN_NAMES = (
    "Anna Maria John James David Sarah Emma Peter Laura Michael Thomas Julia Carlos Sofia Pierre Ahmed Fatima Priya"
).split()
_COMMON_WORDS = "the of and to a in is that it for on with as at by was this from de la der und en".split()
_SYLLABLES = (
    "an ba ce di el fo ga hi in jo ka le mi no or pa qu re so th un ve wa ly".split()
)
_ALPHABETS = {
    "#": string.digits,
    "~": string.digits + "abcdef",
    "^": string.ascii_uppercase,
    "%": string.ascii_letters + string.digits,
}
_PLACEHOLDER = re.compile(r"[#~^%]|\{\w\}")


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(placeholder: re.Match) -> str:
        if placeholder[0] in _ALPHABETS:
            return rng.choice(_ALPHABETS[placeholder[0]])
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        small_number = rng.randint(1, rng.choice((9, 99, 999)))
        given_name = rng.choice(_GIVEN_NAMES)
        return placeholder[0].format(
            w=word, W=word.title(), G=given_name, n=small_number, b=rng.randrange(256)
        )

    return _PLACEHOLDER.sub(fill_placeholder, template)


def _generate_prose(rng: random.Random) -> str:
    choices = ("", "{w}", "{w},", "{w}. {W}", "{w}.\n{W}", "{W}")
    templates = rng.choices(choices, (8, 8, 1, 1, 1, 1), k=rng.randint(0, 3))
    return " ".join(
        _fill_template(template, rng) or rng.choice(_COMMON_WORDS)
        for template in templates
    )


def _generate_card_number(template: str, luhn_valid: bool, rng: random.Random) -> str:
    while (
        passes_luhn(extract_digits(number := _fill_template(template, rng)))
        != luhn_valid
    ):
        pass
    return number


def _generate_example(rng: random.Random) -> tuple[str, list[Span]]:
    text, spans = _generate_prose(rng), []
    for _ in range(rng.choice((1, 1, 1, 2))):
        text += " " if text and not text.endswith(" ") else ""
        kind = rng.choice(
            [*ENTITY_TEMPLATES, "name", "bare name", "wrong checksum", *["decoy"] * 5]
        )
        if kind == "decoy":
            text += _fill_template(rng.choice(NEGATIVE_TEMPLATES), rng)
        elif kind == "wrong checksum":
            text += _generate_card_number(
                rng.choice(ENTITY_TEMPLATES["card"][0]), False, rng
            )
        else:
            template, prefix = (
                ("{G} {W}", "")
                if kind == "bare name"
                else map(rng.choice, ENTITY_TEMPLATES[kind])
            )
            kind = kind.removeprefix("bare ")
            entity = (
                _generate_card_number(template, True, rng)
                if kind == "card"
                else _fill_template(template, rng)
            )
            spans.append(Span(kind, len(text + prefix), len(text + prefix + entity)))
            text += prefix + entity + '"' * prefix.count('"')
        suffix = rng.choice((" ", " ", " ", ", ", ". ", "! ", "\n")) + _generate_prose(
            rng
        )
        # A capitalised word directly after a name would look like part of the name.
        text += suffix.lower() if kind == "name" and suffix[0] == " " else suffix
    return text.strip(), spans


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate `count` short texts with ground-truth spans. Use a different seed for a test set."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(count)]
