"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

Uses an alternating Feistel network with digit-wise modular addition, following Bellare, Rogaway and Spies,
"The FFX mode of operation for format-preserving encryption" (2010), with SHA-256 as the round function.
Each digit stays below its own radix, so the output always preserves the format.
"""

from dataclasses import dataclass, field
from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    pmod,
    sequence,
    sha2,
    substring,
    to_json,
    transform,
    when,
)

from bunkhouse.llm.expressions import let

_ROUNDS = 10


@dataclass(frozen=True)
class Feistel:
    """A Feistel permutation determined by ``key``, or its inverse."""

    key: str = field(repr=False)
    inverse: bool = False

    def __post_init__(self) -> None:
        if not self.key:
            raise ValueError("The key must not be empty.")

    def __call__(self, places: Column, radices: Column, tweak: str) -> Column:
        """Permute an array of digits, each below its radix. Each ``tweak`` gives an independent permutation."""
        subkey = sha256(f"{tweak}\0{self.key}".encode()).hexdigest()
        rounds = (
            sequence(lit(_ROUNDS), lit(1))
            if self.inverse
            else sequence(lit(1), lit(_ROUNDS))
        )
        sign = -1 if self.inverse else 1

        def apply_round(state: Column, round_number: Column, moduli: Column) -> Column:
            def is_fixed(index: Column) -> Column:
                return (index + round_number) % 2 == 0

            def shift_digit(seed: Column, digit: Column, index: Column) -> Column:
                shift = conv(
                    substring(sha2(concat_ws(":", seed, index), 256), 1, 15), 16, 10
                ).cast("long")
                return when(is_fixed(index), digit).otherwise(
                    pmod(digit + sign * shift, moduli[index])
                )

            fixed_half = F.filter(state, lambda _, index: is_fixed(index))
            message = concat_ws(
                ":", lit(subkey), round_number, to_json(moduli), to_json(fixed_half)
            )
            digest = sha2(message, 256)
            return let(
                digest,
                lambda seed: transform(
                    state, lambda digit, index: shift_digit(seed, digit, index)
                ),
            )

        initial = places.cast("ARRAY<BIGINT>")
        return let(
            radices,
            lambda moduli: aggregate(
                rounds, initial, lambda state, i: apply_round(state, i, moduli)
            ),
        )
