"""DataFrame operators of the detection job: events, identity, presence, rules, windows."""
