"""Buyer analytics. A buyer is a unique person, whose customer id changes with each checkout."""
