"""The restaurant warehouse: model builders and the runnable jobs built from them."""
