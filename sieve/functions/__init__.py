"""Column expressions used by the operators."""

from sieve.functions import lines, slots, split

__all__ = ["lines", "slots", "split"]
