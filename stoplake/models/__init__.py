"""Models trained on earlier stops and evaluated on later ones."""

from datetime import date

# Rows on or after this date are held out from training.
DEFAULT_CUTOFF = date(2026, 1, 1)
