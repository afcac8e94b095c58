"""Shared constants: study year, category labels and default lookup tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

STUDY_YEAR = 2022

# Fallback value for a missing borough or a vehicle that matches no rule.
OTHER = "other"

NO_INJURY = "no injury crash"
MODERATE = "moderate crash"
SERIOUS = "serious crash"

# Maps column names to severity labels, ordered from least to most severe.
SEVERITIES = {"no_injury": NO_INJURY, "moderate": MODERATE, "serious": SERIOUS}

# Half-open hour ranges. All other hours, including unknown ones, map to NIGHT.
DAY_PARTS = ((6, 12, "morning"), (12, 18, "afternoon"), (18, 24, "evening"))
NIGHT = "midnight"

# Reporting dimensions: location, time, contributing factor and vehicle class.
DIMENSIONS = ("borough", "day_part", "month", "factor_group", "vehicle_class")


class VehicleRule(NamedTuple):
    """Maps vehicle types containing ``fragment`` to ``vehicle_class``; lowest ``rule_no`` wins."""

    rule_no: int
    fragment: str
    vehicle_class: str


FactorGroups = Mapping[str, str]
VehicleRules = Sequence[VehicleRule]

# Substring match rules for free-text vehicle types, in priority order.
VEHICLE_RULES: VehicleRules = (
    VehicleRule(1, "sedan", "sedan"),
    VehicleRule(2, "station wagon", "SUV"),
    VehicleRule(3, "bus", "bus"),
    VehicleRule(4, "truck", "truck"),
    VehicleRule(5, "bike", "bike"),
    VehicleRule(6, "motor", "motorcycle"),
    VehicleRule(7, "taxi", "taxi"),
    VehicleRule(8, "cab", "taxi"),
    VehicleRule(9, "van", "van"),
    VehicleRule(10, "scooter", "scooter"),
)

# Contributing factors by group. These are exact-match keys, so keep the source data's spelling.
_FACTORS_BY_GROUP = {
    "distraction": (
        "Driver Inattention/Distraction",
        "Outside Car Distraction",
        "Passenger Distraction",
    ),
    "driver's improper operation": (
        "Aggressive Driving/Road Rage",
        "Backing Unsafely",
        "Cell Phone (hand-Held)",
        "Cell Phone (hands-free)",
        "Driver Inexperience",
        "Eating or Drinking",
        "Failure to Keep Right",
        "Failure to Yield Right-of-Way",
        "Following Too Closely",
        "Other Electronic Device",
        "Passing or Lane Usage Improper",
        "Passing Too Closely",
        "Reaction to Uninvolved Vehicle",
        "Texting",
        "Traffic Control Disregarded",
        "Turning Improperly",
        "Unsafe Lane Changing",
        "Unsafe Speed",
        "Using On Board Navigation Device",
    ),
    "health issue": (
        "Fatigued/Drowsy",
        "Fell Asleep",
        "Illnes",
        "Lost Consciousness",
        "Physical Disability",
        "Prescription Medication",
    ),
    "illegal behavior": (
        "Alcohol Involvement",
        "Drugs (illegal)",
        "Listening/Using Headphones",
    ),
    "other": ("Unspecified",),
    "road issue": (
        "Glare",
        "Lane Marking Improper/Inadequate",
        "Obstruction/Debris",
        "Other Lighting Defects",
        "Pavement Defective",
        "Pavement Slippery",
        "Shoulders Defective/Improper",
        "Traffic Control Device Improper/Non-Working",
        "View Obstructed/Limited",
    ),
    "third party issue": (
        "Animals Action",
        "Other Vehicular",
        "Pedestrian/Bicyclist/Other Pedestrian Error/Confusion",
    ),
    "vehicle defection": (
        "Accelerator Defective",
        "Brakes Defective",
        "Driverless/Runaway Vehicle",
        "Headlights Defective",
        "Oversized Vehicle",
        "Steering Failure",
        "Tinted Windows",
        "Tire Failure/Inadequate",
        "Tow Hitch Defective",
        "Vehicle Vandalism",
        "Windshield Inadequate",
    ),
}

FACTOR_GROUPS: FactorGroups = {
    factor: group for group, factors in _FACTORS_BY_GROUP.items() for factor in factors
}
