"""Parse TOML audience specifications, so that campaigns can be added without code changes.

Sections map to the fields of `Audience` and its nested configs; see `winter_campaign.toml` for an example.
"""

from __future__ import annotations

import tomllib
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from offerloom.functions.dates import Period
from offerloom.functions.rules import Rule
from offerloom.operators.audience import Arms, Audience, ColumnSubsegments
from offerloom.operators.offers import OfferConfig, ScoreFilter, Tier
from offerloom.operators.seeds import SeedSet
from offerloom.operators.spend import PurchaseFilter
from offerloom.operators.wash import WashConfig

Parser = Callable[[Any], Any]


class InvalidSpecificationError(ValueError):
    """Raised when a specification has missing, unknown or conflicting settings."""


def _section_parser(config_cls: type, **field_parsers: Parser) -> Parser:
    """Return a parser that builds `config_cls` from a TOML table, using `field_parsers` for nested tables."""

    def parse(section: Mapping[str, Any]) -> Any:
        return config_cls(
            **{
                name: field_parsers.get(name, _list_to_tuple)(value)
                for name, value in section.items()
            }
        )

    return parse


def _list_parser(item_parser: Parser) -> Callable[[Sequence[Any]], tuple]:
    return lambda items: tuple(map(item_parser, items))


def _list_to_tuple(value: Any) -> Any:
    return tuple(value) if isinstance(value, list) else value


_parse_period = _section_parser(Period)
_parse_rules = _list_parser(_section_parser(Rule))
_parse_purchases = _section_parser(PurchaseFilter, period=_parse_period)
_parse_offers = _section_parser(
    OfferConfig,
    purchases=_parse_purchases,
    scores=_section_parser(ScoreFilter),
    tiers=_list_parser(_section_parser(Tier)),
)
_audience = _section_parser(
    Audience,
    period=_parse_period,
    wash=_section_parser(
        WashConfig, exclusions=_parse_rules, activity=_parse_purchases
    ),
    segments=lambda section: (
        _parse_offers(section)
        if "tiers" in section
        else _section_parser(ColumnSubsegments)(section)
    ),
    arms=_section_parser(Arms, rules=_parse_rules),
    seed_sets=_list_parser(_section_parser(SeedSet)),
)


def parse_audience(text: str) -> Audience:
    try:
        return _audience(tomllib.loads(text))
    except (AttributeError, TypeError, ValueError) as exc:
        raise InvalidSpecificationError(str(exc)) from exc
