"""Small models fitted to the source sheets: selling prices, revenue, demand and stock levels."""
