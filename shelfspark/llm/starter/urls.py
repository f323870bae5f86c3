"""Synthetic URLs of benign sites and of sites to exclude from a training corpus."""

from random import Random

from shelfspark.llm.starter import prose

SCHEMA = "url string, blocked boolean"

# Keywords found in the URLs of gambling, pharmacy, adult, tracking, fraud and piracy sites.
BLOCKED_TOPICS = (
    "casino poker bet bets betting slots jackpot roulette lotto gambling win",
    "pills pharma viagra cialis meds rx steroids cheap",
    "porn xxx sex adult escort nude cams",
    "ads adserver track tracker tracking clicks popunder affiliate pixel",
    "payday loans prize winner giveaway forex airdrop cash free",
    "warez torrent crack keygen pirate replica",
)
ORDINARY_WORDS = (
    "news journal daily times review science research university library museum history health"
    " travel garden recipes kitchen sports weather music books film art city council school wiki"
    " docs forum guide help support about article story archive topic learn energy nature law"
    " software manual shop market finance family community winter better address windows"
    " sussex alphabet downloads roads freedom pillow cashew camera"
    " prizes awards laureates winners winning pharmacology pharmacy medicine medieval drugs trials"
    " adulthood sexuality essex tracks soundtrack racetrack issues pixels loanwords cashmere"
    " freeware freeway beta between diabetes crackers replication pirates specialist timeslots"
    " caterpillars campus physics chemistry literature government foundation institute education"
).split()

# Blocked-topic keywords that benign sites also use. On their own, they never block a URL.
AMBIGUOUS_WORDS = (
    "win winner prize free cash cheap track tracking pixel loans replica".split()
)

_SUBDOMAINS = ["", "", "", "www.", "www.", "m.", "blog.", "en."]
_DOMAINS = ["example", "example.com", "example.net", "example.org", "test"]
_DOMAINS += [
    f"example.{suffix}" for suffix in "gov edu int io info de fr co.uk ac.uk".split()
]
_PATH_PREFIXES = ["", "", "/en", "/de", "/fr", "/es", "/page", "/2024/05"]


def generate_labelled_urls(count: int = 6000, seed: int = 1) -> list[tuple[str, bool]]:
    """Generate ``(url, blocked)`` pairs, a third with blocked keywords in the host or path.

    All other URL components are sampled from the same distribution for both classes.
    """
    random = Random(seed)

    def generate_slug(keywords: list[str] | None) -> str:
        parts = [
            (
                random.choice(ORDINARY_WORDS)
                if random.random() < 0.5
                else prose.word(random)
            )
            for _ in range(random.randint(0, 1) if keywords else random.randint(1, 3))
        ]
        if keywords:
            parts.append(
                random.choice(
                    [word for word in keywords if word not in AMBIGUOUS_WORDS]
                )
            )
            parts += random.sample(keywords, random.randint(0, 1))
        elif random.random() < 0.1:
            parts.append(random.choice(AMBIGUOUS_WORDS))
        random.shuffle(parts)
        return random.choice(["-", "-", ""]).join(parts)

    def generate_url(blocked: bool) -> str:
        keywords = random.choice(BLOCKED_TOPICS).split() if blocked else None
        host_keywords, path_keywords = random.choice(
            [(keywords, None)] * 3 + [(keywords, keywords), (None, keywords)]
        )
        host = f"{random.choice(_SUBDOMAINS)}{generate_slug(host_keywords)}.{random.choice(_DOMAINS)}"
        last_segment = (
            generate_slug(path_keywords)
            if path_keywords or random.random() < 0.5
            else random.randrange(10**5)
        )
        suffix = random.choice(["", "/", ".html", ".php"])
        return f"https://{host}{random.choice(_PATH_PREFIXES)}/{last_segment}{suffix}"

    return [(generate_url(i % 3 == 0), i % 3 == 0) for i in range(count)]
