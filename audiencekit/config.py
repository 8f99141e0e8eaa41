"""Run parameters: the run clock, link prefixes and voucher policies."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timedelta


def parse_time(value: str | datetime | date) -> datetime:
    """Accept a datetime, a date (midnight) or an ISO text ('2026-07-10 16:00')."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.fromisoformat(str(value).strip().replace("T", " "))


def minus_years(ts: datetime, years: int) -> datetime:
    """Calendar subtraction of whole years; 29 February falls back to the 28th."""
    year = ts.year - years
    try:
        return ts.replace(year=year)
    except ValueError:
        return ts.replace(year=year, day=28)


@dataclass(frozen=True)
class RunClock:
    """One run timestamp in business wall-clock time, with derived bounds."""

    as_of: datetime

    @staticmethod
    def of(value: str | datetime | date) -> "RunClock":
        return RunClock(parse_time(value))

    @property
    def today(self) -> date:
        return self.as_of.date()

    @property
    def midnight(self) -> datetime:
        return datetime(self.as_of.year, self.as_of.month, self.as_of.day)

    def days_ago(self, days: int) -> datetime:
        return self.as_of - timedelta(days=days)

    def years_ago(self, years: int) -> datetime:
        return minus_years(self.as_of, years)

    @property
    def iso_week(self) -> str:
        year, week, _ = self.as_of.isocalendar()
        return f"{year}-W{week:02d}"

    @property
    def weekday(self) -> str:
        return self.as_of.strftime("%A")


@dataclass(frozen=True)
class Links:
    """Prefixes for item page links and image links."""

    item_base: str = "https://shop.example/items/"
    image_cdn: str = "https://cdn.shop.example/"
    claim_base: str = "https://shop.example/vouchers"
    placeholder_name: str = "Item"


@dataclass(frozen=True)
class RuleTemplate:
    rule_type: str
    value: str
    operator: str | None = "include"


@dataclass(frozen=True)
class VoucherPolicy:
    """Terms of the vouchers one campaign issues.

    ``rules`` and ``business_rules`` are written after the owner rule, in
    order; ``item_types`` becomes the trailing ``item_type`` rule. The value
    ``{{item_ids}}`` (or an empty value) expands to the voucher's item scope and
    ``{{user_id}}`` to the owner.
    """

    campaign: str
    title: str
    percent: int
    cap: int
    min_purchase: int = 0
    duration_days: int = 14
    append_user_name: bool = False
    rules: tuple[RuleTemplate, ...] = ()
    business_rules: tuple[RuleTemplate, ...] = ()
    item_types: tuple[str, ...] = ()
    parent_voucher_id: int | None = None
    parent_code: str | None = None
    voucher_type: str = "discount_percent"
    distribution: str = "manual"

    def with_parent(self, voucher_id: int | None = None, code: str | None = None) -> "VoucherPolicy":
        from dataclasses import replace

        return replace(self, parent_voucher_id=voucher_id, parent_code=code)


def _r(t: str, v: str) -> RuleTemplate:
    return RuleTemplate(t, v, "include")


# Default campaign voucher terms: percent off, cap, minimum purchase and the
# restriction rules each campaign attaches, in the order they are written.
BIRTHDAY_POLICY = VoucherPolicy(
    campaign="birthday", title="Birthday voucher", percent=15, cap=150_000,
    append_user_name=True,
    rules=(_r("item_remaining_life_min", "90"), _r("item_age_min", "30")),
    business_rules=(_r("gp_ratio_min", "40"), _r("stock_min", "3")),
    item_types=("ready",),
)
ANNIVERSARY_POLICY = VoucherPolicy(
    campaign="anniversary", title="Anniversary voucher", percent=15, cap=120_000,
    append_user_name=True,
    rules=(_r("item_age_min", "30"), _r("item_remaining_life_min", "45")),
    business_rules=(_r("stock_min", "3"), _r("gp_ratio_min", "30")),
    item_types=("ready",),
)
WINBACK_POLICY = VoucherPolicy(
    campaign="winback", title="Welcome back voucher", percent=12, cap=130_000,
    min_purchase=300_000,
    rules=(_r("item_age_min", "60"), _r("item_remaining_life_min", "90")),
    business_rules=(_r("gp_ratio_min", "45"),),
    item_types=("ready",),
)
RESTOCK_HIGH_POLICY = VoucherPolicy(
    campaign="restock", title="Wishlist back in stock", percent=8, cap=150_000,
    rules=(_r("item_age_min", "30"), _r("item_id", "{{item_ids}}")),
    business_rules=(_r("gp_ratio_min", "35"),),
)
RESTOCK_LOW_POLICY = VoucherPolicy(
    campaign="restock", title="Wishlist back in stock", percent=6, cap=150_000,
    rules=(_r("item_age_min", "30"), _r("item_id", "{{item_ids}}")),
    business_rules=(_r("gp_ratio_min", "25"),),
)


@dataclass(frozen=True)
class CampaignConfig:
    """Everything a campaign run needs beyond the tables and the clock."""

    secret: str | None = None
    # Code of the pricing voucher that new vouchers link to, unless their policy names its own.
    pricing_code: str | None = None
    links: Links = field(default_factory=Links)
    birthday: VoucherPolicy | None = BIRTHDAY_POLICY
    anniversary: VoucherPolicy | None = ANNIVERSARY_POLICY
    winback: VoucherPolicy | None = WINBACK_POLICY
    restock_tiers: tuple[VoucherPolicy, ...] = (RESTOCK_HIGH_POLICY, RESTOCK_LOW_POLICY)
    restock_days: int = 7
    restock_cap: int = 10
    preorder_cap: int = 5
    timezone_offset: str = "Z"

    def require_secret(self) -> str:
        if not self.secret:
            raise ValueError("issuing voucher codes requires a non-empty secret")
        return self.secret

    def priced(self, policy: VoucherPolicy) -> VoucherPolicy:
        """The policy with a pricing voucher; issuing without one is an error."""
        if policy.parent_voucher_id is not None or policy.parent_code:
            return policy
        if not self.pricing_code:
            raise ValueError(f"{policy.campaign} vouchers need a pricing voucher: set pricing_code")
        return policy.with_parent(code=self.pricing_code)
