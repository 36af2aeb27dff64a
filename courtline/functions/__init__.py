"""Column expressions. All are built-in Spark expressions except ``fold_name``."""

from courtline.functions.money import parse_money, strip_chars
from courtline.functions.names import fold_name, is_total_label
from courtline.functions.rates import per_game, round_half_up

__all__ = [
    "parse_money", "strip_chars", "fold_name", "is_total_label", "per_game",
    "round_half_up",
]
