"""Column helpers: order keys, matchup keys, losses and vector maths."""
