"""DataFrame-to-DataFrame operators: decoding, bars, signals, serving and upkeep."""
