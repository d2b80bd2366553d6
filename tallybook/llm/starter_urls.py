"""Synthetic labelled URLs for bootstrapping a model until you have your own training data.

All URLs are generated from the topic words below. Both classes share the same prefixes, domains
and path patterns, so that only the topic words predict the label.
"""

from random import Random
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Topics of unwanted sites: gambling, pill shops, adult content, tracking, scams and piracy.
UNWANTED_TOPICS = """casino poker slots jackpot roulette bets betting lottery bonus
    pills viagra cialis steroids porn xxx escort camgirls
    ads adserver banners clicks popunder track tracker
    spam scam phishing malware payday giveaway prizes cheap replica warez keygen torrent""".split()
# Topics of benign sites.
ORDINARY_TOPICS = (
    """news weather science history library museum university school research health
    garden kitchen recipes travel theatre music books poetry physics mathematics software manual
    council transport railway nature energy journal letters engineering dictionary northern
    station learning wissen zeitung cuisine actualites ciencia noticias""".split()
)

_HOST_PREFIXES = ["", "www.", "m.", "blog.", "shop."]
_DOMAINS = ["example.com", "example.org", "example.net", "example", "test"]
_PATH_PREFIXES = ["", "/en", "/de", "/fr", "/es", "/page", "/2020/05"]
_PATH_SUFFIXES = ["", "/", ".html", ".php"]


def generate_starter_urls(
    spark: SparkSession, num_rows: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate rows of ``url`` and ``blocked``, with a third of them labelled as blocked."""
    rng = Random(seed)

    def sample_benign_word() -> str:
        random_word = "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
        return rng.choice([random_word, rng.choice(ORDINARY_TOPICS)])

    def generate_url(blocked: bool) -> str:
        words = [
            rng.choice(UNWANTED_TOPICS) if blocked else sample_benign_word()
            for _ in range(2)
        ]
        words = rng.choice(
            [
                words,
                words[:1],
                [words[0], sample_benign_word()],
                [sample_benign_word(), words[0]],
            ]
        )
        slug = rng.choice(["-", ""]).join(words)
        page_id = str(rng.randrange(100_000))
        site, page = rng.choice(
            [(slug, page_id), (slug, ""), (sample_benign_word(), slug)]
        )
        path = (
            page and f"{rng.choice(_PATH_PREFIXES)}/{page}{rng.choice(_PATH_SUFFIXES)}"
        )
        return (
            f"https://{rng.choice(_HOST_PREFIXES)}{site}.{rng.choice(_DOMAINS)}{path}"
        )

    labelled_urls = [(generate_url(i % 3 == 0), i % 3 == 0) for i in range(num_rows)]
    return spark.createDataFrame(
        pa.table(list(zip(*labelled_urls)), ["url", "blocked"])
    ).coalesce(1)
