"""DataFrame transformations for audience eligibility, offer assignment and suppression."""
