"""Cross-validated learners and the linear models that blend them."""
