"""Generic table operators with no ad or campaign logic. All remain distributed under heavy key skew."""
