"""Employee bonus eligibility and payout calculations."""
