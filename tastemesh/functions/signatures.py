"""Random-hyperplane signatures. A signature is a string with one of ``-``, ``0``, ``+`` per plane."""

from collections.abc import Iterable, Sequence
from functools import reduce
from hashlib import md5
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    concat,
    conv,
    cos,
    lit,
    pi,
    reverse,
    shiftright,
    sqrt,
    substring,
    transform,
    translate,
    when,
)

from tastemesh.functions.numeric import EPSILON, as_column, ratio_or_zero
from tastemesh.functions.vectors import entries, total

DEFAULT_SEED = 42
PLANES_PER_WORD = 31
_LOW_BITS_MASK = int("01" * PLANES_PER_WORD, 2)


def plane_signs(
    user_id: Column | str, n_planes: int, seed: int = DEFAULT_SEED
) -> Column:
    """Return a user's weight, +1 or -1, for each hyperplane.

    The sign comes from the first bit of the MD5 hash of ``user:plane:seed``, so the planes never
    need to be stored and recomputed tasks produce the same signs.
    """
    prefix = concat(as_column(user_id).cast("string"), lit(":"))

    def hash_to_sign(suffix: Column) -> Column:
        return (
            when(F.md5(concat(prefix, suffix)) < "8", 1).otherwise(-1).cast("tinyint")
        )

    return transform(
        lit([f"{plane}:{seed}" for plane in range(n_planes)]), hash_to_sign
    )


def feature_plane_sign(feature_name: str, plane: int, seed: int = DEFAULT_SEED) -> int:
    """Return a feature's weight for one hyperplane, hashing its name as ``plane_signs`` hashes a user id."""
    return (
        1
        if md5(
            f"{feature_name}:{plane}:{seed}".encode(), usedforsecurity=False
        ).hexdigest()
        < "8"
        else -1
    )


def encode_signature(projections: Iterable[Column]) -> Column:
    """Encode the signs of a vector's hyperplane projections as a string."""
    return concat(
        *(
            when(projection > EPSILON, "+")
            .when(projection < -EPSILON, "-")
            .otherwise("0")
            for projection in projections
        )
    )


def _plane_ranges_by_word(n_planes: int) -> list[range]:
    return [
        range(start, min(start + PLANES_PER_WORD, n_planes))
        for start in range(0, n_planes, PLANES_PER_WORD)
    ]


def pack_signature(signature_text: Column | str, n_planes: int) -> Column:
    """Bit-pack a signature into an array of integers for fast pairwise comparison at scale.

    Each plane uses two bits, least significant first: 01 for ``+``, 10 for ``-`` and 00 for ``0``.
    """
    digits = translate(signature_text, "+-", "12")
    words = (
        reverse(substring(digits, planes.start + 1, len(planes)))
        for planes in _plane_ranges_by_word(n_planes)
    )
    return array(*(conv(word, 4, 10).cast("bigint") for word in words))


def packed_differences(
    left: Column | str, right: Column | str, n_planes: int
) -> list[Column]:
    """Return the bitwise XOR of two packed signatures, one column per word."""
    n_words = len(_plane_ranges_by_word(n_planes))
    return [
        a.bitwiseXOR(b) for a, b in zip(entries(left, n_words), entries(right, n_words))
    ]


def plane_masks(planes: Iterable[int], n_words: int) -> list[int]:
    """Return a bitmask selecting the given planes for each word of a packed signature."""
    masks = [0] * n_words
    for plane in planes:
        masks[plane // PLANES_PER_WORD] |= 0b11 << 2 * (plane % PLANES_PER_WORD)
    return masks


def matches_on_planes(planes: range, differences: Sequence[Column]) -> Column:
    """Check whether two signatures match on all ``planes``, given their ``packed_differences``."""
    masks = plane_masks(planes, len(differences))
    return reduce(
        and_,
        (word.bitwiseAND(mask) == 0 for word, mask in zip(differences, masks) if mask),
    )


def packed_cosine(left: Column | str, right: Column | str, n_planes: int) -> Column:
    """Compute the cosine similarity of two packed signatures using bit counts."""
    differences = packed_differences(left, right, n_planes)
    left_words = entries(left, len(differences))
    right_words = entries(right, len(differences))
    n_same_sign = total(
        bit_count(a.bitwiseAND(b)) for a, b in zip(left_words, right_words)
    )
    n_opposite_sign = total(
        bit_count(word.bitwiseAND(shiftright(word, 1)).bitwiseAND(_LOW_BITS_MASK))
        for word in differences
    )
    norm_product = sqrt(
        total(map(bit_count, left_words)) * total(map(bit_count, right_words))
    )
    return ratio_or_zero(n_same_sign - n_opposite_sign, norm_product)


def estimate_vector_cosine(signature_cosine: Column | str) -> Column:
    """Estimate the cosine similarity of two vectors from that of their signatures.

    Two vectors at an angle t fall on different sides of a random plane with probability t / pi,
    so the cosine of their signatures estimates 1 - 2t / pi rather than cos t (Charikar, 2002).
    """
    return cos(pi() * (1 - as_column(signature_cosine)) / 2)
