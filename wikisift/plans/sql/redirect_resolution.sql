SELECT title, state, final_title, hops FROM {{redirect_ends}}
