"""Small invented texts for the tests, odd ones among them."""

import random

WORDS = {
    "en": "the house stands near a river where people walk with their dogs every morning and talk about weather".split(),
    "de": "das haus steht neben einem fluss wo leute jeden morgen mit ihren hunden gehen und über das wetter reden".split(),
    "fr": "la maison est près du fleuve où les gens se promènent chaque matin avec leurs chiens et parlent du temps".split(),
}
ODD = [None, "", "   \n\t ", "!!! ??? ...", "x", "é", "\U0001f600", "a" * 50_000, "word " * 30_000, "tab\tand\nline\r\nends  "]


def sentence(lang: str, n: int, seed: int) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))
