"""Sales and payment analytics. Sales are the sum of item prices in valid orders."""
