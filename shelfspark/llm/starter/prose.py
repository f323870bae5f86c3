"""Synthetic words and sentences, used as filler text in training examples."""

from random import Random

_ONSETS = "b c d f g h j k l m n p r s t v w z ch sh st th tr".split()
_VOWELS = "a e i o u ea ie ou".split()
_ENDINGS = ["", "", "", "n", "r", "s", "t", "nd", "ng"]
_STOP_WORDS = "a an and as at be by for in is it of on or the to was with".split()


def word(random: Random) -> str:
    """Generate a pronounceable word of one to four syllables."""
    return "".join(
        random.choice(_ONSETS) + random.choice(_VOWELS) + random.choice(_ENDINGS)
        for _ in range(random.choice([1, 1, 2, 2, 2, 3, 4]))
    )


def phrase(random: Random, min_words: int, max_words: int) -> str:
    """Generate a lowercase phrase in which about a third of the words are stop words."""
    return " ".join(
        random.choice(_STOP_WORDS) if random.random() < 1 / 3 else word(random)
        for _ in range(random.randint(min_words, max_words))
    )


def generate_sentences(random: Random, min_sentences: int, max_sentences: int) -> str:
    """Generate sentences of 1 to 18 words each."""
    count = random.randint(min_sentences, max_sentences)
    return " ".join(phrase(random, 1, 18).capitalize() + "." for _ in range(count))
