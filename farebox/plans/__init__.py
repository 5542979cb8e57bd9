"""Query plans: staging and core models, analytical questions, warehouse layout."""
