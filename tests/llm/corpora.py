"""Made-up texts for the tests."""

SCHEMA = "doc_id long, text string, row string"
WORDS = "the river runs past old mills and a small town where people sell bread fish and wool on market days".split()


def plain(rng):
    return ". ".join(" ".join(rng.choice(WORDS) for _ in range(9)).capitalize() for _ in range(rng.randint(2, 8))) + "."


def shouted(rng):
    return " ".join(rng.choice(WORDS).upper() + "!!$$" for _ in range(40))
