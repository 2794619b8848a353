"""Business labels used by the collections desk. Inputs must match exactly, including case and whitespace."""

# Contact log channels.
CALL = "Call"
VISIT = "Visit"

# Dispositions set automatically by the dialer, and the default shown when no agent has entered one.
CONNECTED = "Connected"
MISSED = "Missed"
NO_FEEDBACK = "No Feedback"

# Payment status within the cycle.
PAID = "Paid"
UNPAID = "Unpaid"

# Promise-to-pay (PTP) categories.
FUTURE_PTP = "Future PTP"
TODAYS_PTP = "Today’s PTP"
BROKEN_PTP = "Broken PTP"
NO_PTP = "NA"

# Allocation statuses for accounts assigned to field staff, and the corresponding flag values.
OFFICER_ALLOCATION = "Officer allocation"
MANAGERS_ALLOCATION = "Managers Allocation"
YES = "Yes"
NO = "No"

# Risk tiers keyed by their letter in a risk code, in order of precedence.
RISK_TIERS = {"L": "Low", "M": "Medium", "H": "High"}
NO_RISK_TIER = "No Segment Found"

# Placeholder for missing values in business reports.
DASH = "-"
