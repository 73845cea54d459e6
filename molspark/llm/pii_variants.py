"""Synthetic PII and hard negatives, injected into windows of real text for data augmentation.

Labelled spans are rare and cover few formats. Synthetic PII exposes the tagger to other formats,
and hard negatives keep it from tagging every number as PII.
"""

from __future__ import annotations

import random
import re
import string

# Format placeholders: # is a digit, % a number up to 255, ^ a hex digit, _ a word, ~ a top-level
# domain and a trailing ? the Luhn check digit.
FORMATS = {
    "email": (
        "_@_.~",
        "_._@_.~",
        "_.##@_#._.~",
        "_##@_.~",
        "_+_@_-_.~",
        "_-_@_._.~",
        "_[at]_.~",
        "_ [at] _ [dot] ~",
        "_._(at)_(dot)~",
        "_ @ _.~",
    ),
    "ip": ("%.%.%.%", "%.%.%.%", "%[.]%[.]%[.]%"),
    "card": (
        "###############?",
        "#### #### #### ###?",
        "####-####-####-###?",
        "3### ###### ####?",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "+#-###-###-####",
        "+## ### #######",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
    ),
}
HARD_NEGATIVE_FORMATS = (
    "#",
    "##",
    "###",
    "####",
    "#####",
    "######",
    "########",
    "#.#",
    "#.#.",
    "##.##",
    "$#,###.##",
    "#,###,###",
    "v#.#.#",
    "#.##.#",
    "20##-##-##",
    "##/##/20##",
    "##.##.19##",
    "##:##",
    "##:##:##",
    "19##-20##",
    "(19##)",
    "+#",
    "+##",
    "@_",
    "_.~",
    "www._.~",
    "https://_.~/_",
    "_._",
    "_-_",
    "_#",
    '_ = "_"',
    "[_]",
    "(_)",
    "_ at _",
    "^^^^^^^",
    "^" * 32,
    '"' + "^" * 40 + '"',
    "_ _ _ _",
    "_, _. _ _",
    "_!! _ | _",
)
_DOMAINS = ("com", "org", "net", "edu", "io", "de", "fr", "es", "co.uk", "info")
# Repeat the most common letters to double their sampling weight.
_LETTERS = string.ascii_lowercase + "aeinost"


def luhn_sum(digits: list[int]) -> int:
    """Return the Luhn sum, which is a multiple of ten for a valid card number."""
    return sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )


def generate_synthetic_value(template: str, rng: random.Random) -> str:
    """Generate a random value by filling in the placeholders in ``template``."""

    def generate_word() -> str:
        letters = "".join(rng.choices(_LETTERS, k=rng.randint(1, 11)))
        return letters.capitalize() if rng.random() < 0.15 else letters

    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: str(rng.randrange(rng.choice((10, 256, 256)))),
        "^": lambda: rng.choice("0123456789abcdef"),
        "_": generate_word,
        "~": lambda: rng.choice(_DOMAINS),
    }
    value = re.sub("[#%^_~]", lambda match: generators[match[0]](), template)
    return value.replace(
        "?", str(-luhn_sum([*map(int, filter(str.isdigit, value)), 0]) % 10)
    )
