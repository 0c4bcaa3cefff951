from collections import Counter
from random import Random

from citydesk.llm.variants import VARIANT_BITS, find_multi_variant_bands


def test_returns_each_multi_variant_band_exactly_once(spark):
    rng = Random(0)
    bands = [rng.randrange(-(2**55), 2**55) for _ in range(3000)] + [0] * 1000
    samples = [rng.sample(bands, 40) for _ in range(99)]
    tagged_samples = [
        [band << VARIANT_BITS | rng.choice([0, 0, 7, 255]) for band in sample]
        for sample in samples
    ]
    variant_counts = Counter(
        tagged >> VARIANT_BITS for tagged in set().union(*tagged_samples)
    )
    df = spark.createDataFrame(
        [(tagged,) for tagged in [*tagged_samples, *[[]] * 99]], "tagged array<long>"
    )
    actual = sorted(row.band for row in find_multi_variant_bands(df, 99 * 40).collect())
    assert (
        actual
        == sorted(band for band, n_variants in variant_counts.items() if n_variants > 1)
        != []
    )
