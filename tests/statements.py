"""All plans and their corresponding SQL statements (None if undefined), keyed by plan name."""

import importlib

from sitecast.plans import find_plans

PLANS = find_plans()
STATEMENTS = {
    name: getattr(importlib.import_module(f"{plan.__module__}_sql"), name.upper(), None)
    for name, plan in PLANS.items()
}
