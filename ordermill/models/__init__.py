"""ML jobs trained on order history: lateness, offers, demand and customer segments."""
