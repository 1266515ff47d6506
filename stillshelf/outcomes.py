"""Outcome classes that staff can record for a listed item."""

# Maps each of the five class slugs to its exact note text. Model label indices follow this order.
NOTES = {
    "add_to_picklist": "Add to picklist",
    "update_loc": "Location updated for the item",
    "new_price_sign": "New price print sign has been printed",
    "no_action_taken": "No Action Taken, already out for sale",
    "update_ohq": "Updated the on hands quantity for the item",
}
CLASSES = tuple(NOTES)
NO_ACTION = NOTES["no_action_taken"]

# Legacy notes that training treats as no action. Cutoffs count the scrubber note as an action.
NO_ACTION_ABBREVIATED = "No Action Taken, already OFS"
SCRUBBER_NOTE = "Updated the NOSALES type with scrubber event"
LEGACY_NOTES = (NO_ACTION_ABBREVIATED, SCRUBBER_NOTE)
NO_ACTION_NOTES = (NO_ACTION, NO_ACTION_ABBREVIATED)

# The order of the count and rate columns.
RATE_CLASSES = (
    "no_action_taken",
    "add_to_picklist",
    "update_ohq",
    "update_loc",
    "new_price_sign",
)

# Models are evaluated on the two actions that correct stock; cutoffs apply to all four actions.
STOCK_CLASSES = ("add_to_picklist", "update_ohq")
ACTION_CLASSES = ("add_to_picklist", "update_loc", "new_price_sign", "update_ohq")

PROBABILITY_COLUMNS = tuple(f"p_{slug}" for slug in CLASSES)
