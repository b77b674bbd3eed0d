"""Prose made up for the tests."""

import random


def prose(seed: int, words: int = 80) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("aeioubdklmnrst") for _ in range(draw.randint(2, 9))) for _ in range(words)]
