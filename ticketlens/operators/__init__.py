"""DataFrame operators: peers, sales curves, payments, funnels, segments, audience."""
