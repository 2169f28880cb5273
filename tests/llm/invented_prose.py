"""Text for the tests that looks like prose and means nothing."""

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()


def prose(seed: int, n: int) -> str:
    """``n`` words without a pattern that repeats between seeds."""
    words = []
    for _ in range(n):
        seed = (seed * 1103515245 + 12345) % (1 << 31)
        words.append(WORDS[seed >> 16 & 15] + WORDS[seed >> 20 & 15])
    return " ".join(words)
