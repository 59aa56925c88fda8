from docmart.cli import main

main()
